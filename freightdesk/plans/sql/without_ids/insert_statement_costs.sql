-- Fee lines the cost insert adds (surrogate id left out).
WITH s AS (
  SELECT * FROM statement_stage WHERE stmt_no IS NOT NULL AND stmt_created IS NOT NULL
), m AS (
  SELECT lower(rtrim(stmt_no)) AS doc_key, max(stmt_created) AS v FROM s GROUP BY 1
), latest AS (
  SELECT s.* FROM s JOIN m ON lower(rtrim(s.stmt_no)) = m.doc_key AND s.stmt_created = m.v
  WHERE s.stmt_status IS NOT NULL AND lower(rtrim(s.stmt_status)) <> 'испорчена'
), parents AS (
  SELECT t.statement_id, l.* FROM latest l
  JOIN statements t
    ON lower(rtrim(t.statement_num)) = CASE WHEN trim(l.stmt_no) <> '' THEN lower(rtrim(l.stmt_no)) END
), fees AS (
  SELECT statement_id, 1 AS cost_id, fee_usage AS fee_text FROM parents
  UNION ALL SELECT statement_id, 3, fee_placement FROM parents
  UNION ALL SELECT statement_id, 2, fee_shunting FROM parents
  UNION ALL SELECT statement_id, 4, fee_weighing FROM parents
  UNION ALL SELECT statement_id, 5, fee_standing FROM parents
  UNION ALL SELECT statement_id, 6, fee_guarding FROM parents
)
SELECT f.statement_id, f.cost_id,
  CASE WHEN trim(f.fee_text) <> '' THEN CAST(replace(trim(f.fee_text), ',', '.') AS DOUBLE) END AS amount
FROM fees f
WHERE f.fee_text IS NOT NULL AND rtrim(f.fee_text) <> '0'
  AND NOT EXISTS (SELECT 1 FROM statement_costs c WHERE c.statement_id = f.statement_id
                  AND c.cost_id = f.cost_id AND c.amount IS NOT NULL)
