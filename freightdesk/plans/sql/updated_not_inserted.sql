-- Stored waybill ids the update matches; ids inserted in the same run are new and never stored.
WITH k AS (
  SELECT DISTINCT
    CASE WHEN trim(bill_no) <> '' THEN lower(rtrim(bill_no)) END AS doc_key,
    CASE WHEN trim(dep_station) <> '' THEN CAST(trim(dep_station) AS INTEGER) END AS key_st
  FROM bill_stage
)
SELECT DISTINCT b.bill_id
FROM bills b JOIN k ON lower(rtrim(b.bill_num)) = k.doc_key AND b.dep_st = k.key_st
