-- Stored waybill keys whose greatest-version staged rows disagree on the update cells.
WITH k AS (
  SELECT *,
    CASE WHEN trim(bill_no) <> '' THEN lower(rtrim(bill_no)) END AS doc_key,
    CASE WHEN trim(dep_station) <> '' THEN CAST(trim(dep_station) AS INTEGER) END AS key_st
  FROM bill_stage
), stored AS (
  SELECT DISTINCT lower(rtrim(bill_num)) AS doc_key, dep_st AS key_st FROM bills
), keyed AS (
  SELECT k.* FROM k JOIN stored USING (doc_key, key_st)
), top AS (
  SELECT doc_key, key_st, max(doc_created) AS version FROM keyed GROUP BY 1, 2
), at_top AS (
  SELECT k.*, t.version FROM keyed k JOIN top t USING (doc_key, key_st)
  WHERE k.doc_created IS NOT DISTINCT FROM t.version
)
SELECT doc_key, key_st AS dep_st, version, count(*) AS variants
FROM (
  SELECT DISTINCT doc_key, key_st, version, dest_station, bill_status, taken_over, arrived, released,
    consignee_okpo, consignee_name, cargo_weight_kg, wagon_count, dep_freight, dep_vat, arr_vat_total
  FROM at_top
)
GROUP BY doc_key, key_st, version
HAVING count(*) > 1
