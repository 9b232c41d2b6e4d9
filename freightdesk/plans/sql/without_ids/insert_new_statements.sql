-- Statement rows the insert adds (surrogate id left out): latest unspoiled rows whose
-- number is not stored; tied and repeated rows all count.
WITH s AS (
  SELECT * FROM statement_stage WHERE stmt_no IS NOT NULL AND stmt_created IS NOT NULL
), m AS (
  SELECT lower(rtrim(stmt_no)) AS doc_key, max(stmt_created) AS v FROM s GROUP BY 1
), latest AS (
  SELECT s.* FROM s JOIN m ON lower(rtrim(s.stmt_no)) = m.doc_key AND s.stmt_created = m.v
  WHERE s.stmt_status IS NOT NULL AND lower(rtrim(s.stmt_status)) <> 'испорчена'
)
SELECT
  CASE WHEN trim(l.stmt_ext_id) <> '' THEN CAST(trim(l.stmt_ext_id) AS INTEGER) END AS ext_statement_id,
  CASE WHEN trim(l.stmt_no) <> '' THEN left(l.stmt_no, 255) END AS statement_num,
  CASE WHEN trim(l.stmt_created) <> '' THEN strptime(trim(l.stmt_created), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS pu_date,
  CASE WHEN trim(l.stmt_status) <> '' THEN left(l.stmt_status, 255) END AS pu_state,
  CASE WHEN trim(l.station_code) <> '' THEN CAST(trim(l.station_code) AS INTEGER) END AS station,
  CASE WHEN trim(l.payer_okpo) <> '' THEN CAST(trim(l.payer_okpo) AS INTEGER) END AS payer_okpo,
  CASE WHEN trim(l.payer_name) <> '' THEN left(l.payer_name, 255) END AS payer,
  CASE WHEN trim(l.fee_total) <> '' THEN CAST(replace(trim(l.fee_total), ',', '.') AS DOUBLE) END AS total
FROM latest l
WHERE NOT EXISTS (
  SELECT 1 FROM statements t
  WHERE lower(rtrim(t.statement_num)) = CASE WHEN trim(l.stmt_no) <> '' THEN lower(rtrim(l.stmt_no)) END)
