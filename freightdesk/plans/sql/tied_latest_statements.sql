-- Statement groups whose greatest version text is carried by more than one staged row.
WITH s AS (
  SELECT * FROM statement_stage WHERE stmt_no IS NOT NULL AND stmt_created IS NOT NULL
), m AS (
  SELECT lower(rtrim(stmt_no)) AS doc_key, max(stmt_created) AS v FROM s GROUP BY 1
), latest AS (
  SELECT m.doc_key, m.v, s.* FROM s JOIN m ON lower(rtrim(s.stmt_no)) = m.doc_key AND s.stmt_created = m.v
), d AS (
  SELECT doc_key, count(*) AS distinct_rows FROM (
    SELECT DISTINCT doc_key, stmt_ext_id, stmt_no, stmt_created, stmt_status, station_code, payer_okpo,
      payer_name, fee_total, fee_usage, fee_placement, fee_shunting, fee_weighing, fee_standing, fee_guarding
    FROM latest) GROUP BY doc_key
)
SELECT l.doc_key, max(l.v) AS latest_version, count(*) AS rows, max(d.distinct_rows) AS distinct_rows
FROM latest l JOIN d USING (doc_key)
GROUP BY l.doc_key
HAVING count(*) > 1
