-- Per waybill number group: greatest version text and rows carrying a version.
SELECT lower(rtrim(bill_no)) AS doc_key, max(doc_created) AS max_version, count(*) AS rows
FROM bill_stage
WHERE bill_no IS NOT NULL AND doc_created IS NOT NULL
GROUP BY 1
