-- Staged waybill rows carrying the greatest version text of their number group.
WITH s AS (
  SELECT * FROM bill_stage WHERE bill_no IS NOT NULL AND doc_created IS NOT NULL
), m AS (
  SELECT lower(rtrim(bill_no)) AS doc_key, max(doc_created) AS v FROM s GROUP BY 1
)
SELECT s.* FROM s JOIN m ON lower(rtrim(s.bill_no)) = m.doc_key AND s.doc_created = m.v
