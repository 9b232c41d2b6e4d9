-- Stored waybills with the staged rows and distinct versions that match their key.
WITH k AS (
  SELECT doc_created,
    CASE WHEN trim(bill_no) <> '' THEN lower(rtrim(bill_no)) END AS doc_key,
    CASE WHEN trim(dep_station) <> '' THEN CAST(trim(dep_station) AS INTEGER) END AS key_st
  FROM bill_stage
)
SELECT b.bill_id, count(*) AS staged_rows, count(DISTINCT k.doc_created) AS versions
FROM bills b JOIN k ON lower(rtrim(b.bill_num)) = k.doc_key AND b.dep_st = k.key_st
GROUP BY b.bill_id
