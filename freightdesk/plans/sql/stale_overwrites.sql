-- Stored waybills the update overwrites from a staged row older than the stored version.
WITH k AS (
  SELECT *,
    CASE WHEN trim(bill_no) <> '' THEN lower(rtrim(bill_no)) END AS doc_key,
    CASE WHEN trim(dep_station) <> '' THEN CAST(trim(dep_station) AS INTEGER) END AS key_st
  FROM bill_stage
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY doc_key, key_st
    ORDER BY doc_created DESC NULLS LAST, dest_station DESC NULLS LAST, bill_status DESC NULLS LAST,
      taken_over DESC NULLS LAST, arrived DESC NULLS LAST, released DESC NULLS LAST,
      consignee_okpo DESC NULLS LAST, consignee_name DESC NULLS LAST, cargo_weight_kg DESC NULLS LAST,
      wagon_count DESC NULLS LAST, dep_freight DESC NULLS LAST, dep_vat DESC NULLS LAST,
      arr_vat_total DESC NULLS LAST) AS rn
  FROM k WHERE doc_key IS NOT NULL AND key_st IS NOT NULL
), best AS (
  SELECT doc_key, key_st,
    CASE WHEN trim(doc_created) <> '' THEN strptime(trim(doc_created), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS staged_created
  FROM ranked WHERE rn = 1
)
SELECT b.bill_id, b.bill_create_date AS stored_created, s.staged_created
FROM bills b JOIN best s ON lower(rtrim(b.bill_num)) = s.doc_key AND b.dep_st = s.key_st
WHERE b.bill_create_date IS NOT NULL AND s.staged_created IS NOT NULL
  AND b.bill_create_date > s.staged_created
