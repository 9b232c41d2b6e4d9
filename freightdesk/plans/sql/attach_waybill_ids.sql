-- Latest staged wagon rows paired with every stored waybill of their business key.
WITH s AS (
  SELECT * FROM bill_stage WHERE bill_no IS NOT NULL AND doc_created IS NOT NULL
), m AS (
  SELECT lower(rtrim(bill_no)) AS doc_key, max(doc_created) AS v FROM s GROUP BY 1
), latest AS (
  SELECT s.* FROM s JOIN m ON lower(rtrim(s.bill_no)) = m.doc_key AND s.doc_created = m.v
)
SELECT b.bill_id,
  CASE WHEN trim(l.wagon_no) <> '' THEN CAST(trim(l.wagon_no) AS INTEGER) END AS car_num
FROM latest l
JOIN bills b
  ON lower(rtrim(b.bill_num)) = CASE WHEN trim(l.bill_no) <> '' THEN lower(rtrim(l.bill_no)) END
 AND b.dep_st = CASE WHEN trim(l.dep_station) <> '' THEN CAST(trim(l.dep_station) AS INTEGER) END
