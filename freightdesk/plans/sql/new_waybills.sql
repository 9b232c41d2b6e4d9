-- Distinct staged business keys with no stored waybill.
WITH k AS (
  SELECT DISTINCT
    CASE WHEN trim(bill_no) <> '' THEN lower(rtrim(bill_no)) END AS doc_key,
    CASE WHEN trim(dep_station) <> '' THEN CAST(trim(dep_station) AS INTEGER) END AS dep_st
  FROM bill_stage
)
SELECT k.doc_key, k.dep_st FROM k
LEFT JOIN bills b ON lower(rtrim(b.bill_num)) = k.doc_key AND b.dep_st = k.dep_st
WHERE b.bill_id IS NULL
