-- Change log of the header update: every stored waybill a staged key matches.
WITH k AS (
  SELECT DISTINCT
    CASE WHEN trim(bill_no) <> '' THEN lower(rtrim(bill_no)) END AS doc_key,
    CASE WHEN trim(dep_station) <> '' THEN CAST(trim(dep_station) AS INTEGER) END AS key_st
  FROM bill_stage
)
SELECT 'bills' AS table_name, b.bill_id AS row_id, 'U' AS op
FROM bills b JOIN k ON lower(rtrim(b.bill_num)) = k.doc_key AND b.dep_st = k.key_st
