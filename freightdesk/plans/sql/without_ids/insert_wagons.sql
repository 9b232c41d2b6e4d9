-- Wagon rows the child insert adds under stored waybills (surrogate id left out).
WITH s AS (
  SELECT * FROM bill_stage WHERE bill_no IS NOT NULL AND doc_created IS NOT NULL
), m AS (
  SELECT lower(rtrim(bill_no)) AS doc_key, max(doc_created) AS v FROM s GROUP BY 1
), latest AS (
  SELECT s.* FROM s JOIN m ON lower(rtrim(s.bill_no)) = m.doc_key AND s.doc_created = m.v
), pairs AS (
  SELECT b.bill_id, l.*,
    CASE WHEN trim(l.wagon_no) <> '' THEN CAST(trim(l.wagon_no) AS INTEGER) END AS car_num
  FROM latest l
  JOIN bills b
    ON lower(rtrim(b.bill_num)) = CASE WHEN trim(l.bill_no) <> '' THEN lower(rtrim(l.bill_no)) END
   AND b.dep_st = CASE WHEN trim(l.dep_station) <> '' THEN CAST(trim(l.dep_station) AS INTEGER) END
)
SELECT p.bill_id, p.car_num,
  CASE WHEN trim(p.owner_type_code) <> '' THEN CAST(trim(p.owner_type_code) AS INTEGER) END AS car_own_type_id,
  CASE WHEN trim(p.owner_okpo) <> '' THEN CAST(trim(p.owner_okpo) AS INTEGER) END AS car_owner_okpo,
  CASE WHEN trim(p.owner_name) <> '' THEN left(p.owner_name, 255) END AS car_owner,
  CASE WHEN trim(p.loaded_weight_kg) <> '' THEN CAST(trim(p.loaded_weight_kg) AS INTEGER) END AS car_weight
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM bill_cars c WHERE c.bill_id = p.bill_id AND c.car_num = p.car_num)
