-- Staged waybill rows carrying the greatest day-first version timestamp of their group.
WITH s AS (
  SELECT *, strptime(trim(doc_created), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) AS ts
  FROM bill_stage
  WHERE bill_no IS NOT NULL AND doc_created IS NOT NULL AND trim(doc_created) <> ''
), m AS (
  SELECT lower(rtrim(bill_no)) AS doc_key, max(ts) AS ts FROM s GROUP BY 1
)
SELECT s.* EXCLUDE (ts) FROM s JOIN m ON lower(rtrim(s.bill_no)) = m.doc_key AND s.ts = m.ts
