-- Net change log of one statement load: inserted statements, other matched stored
-- statements, and fee lines inserted under stored or newly inserted statements.
WITH s AS (
  SELECT *, CASE WHEN trim(stmt_no) <> '' THEN lower(rtrim(stmt_no)) END AS doc_key
  FROM statement_stage
), m AS (
  SELECT lower(rtrim(stmt_no)) AS g, max(stmt_created) AS v
  FROM s WHERE stmt_no IS NOT NULL AND stmt_created IS NOT NULL GROUP BY 1
), latest AS (
  SELECT s.* FROM s JOIN m ON lower(rtrim(s.stmt_no)) = m.g AND s.stmt_created = m.v
  WHERE s.stmt_no IS NOT NULL AND s.stmt_status IS NOT NULL
    AND lower(rtrim(s.stmt_status)) <> 'испорчена'
), inserted AS (
  SELECT l.* FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM statements t WHERE lower(rtrim(t.statement_num)) = l.doc_key)
), parents AS (
  SELECT t.statement_id, t.statement_num, l.* FROM latest l
  JOIN statements t ON lower(rtrim(t.statement_num)) = l.doc_key
), new_parents AS (
  SELECT CASE WHEN trim(i.stmt_no) <> '' THEN left(i.stmt_no, 255) END AS statement_num, l.*
  FROM inserted i JOIN latest l ON l.doc_key = i.doc_key
), fees AS (
  SELECT statement_id, statement_num, 1 AS cost_id, fee_usage AS fee_text FROM parents
  UNION ALL SELECT statement_id, statement_num, 3, fee_placement FROM parents
  UNION ALL SELECT statement_id, statement_num, 2, fee_shunting FROM parents
  UNION ALL SELECT statement_id, statement_num, 4, fee_weighing FROM parents
  UNION ALL SELECT statement_id, statement_num, 5, fee_standing FROM parents
  UNION ALL SELECT statement_id, statement_num, 6, fee_guarding FROM parents
), new_fees AS (
  SELECT statement_num, 1 AS cost_id, fee_usage AS fee_text FROM new_parents
  UNION ALL SELECT statement_num, 3, fee_placement FROM new_parents
  UNION ALL SELECT statement_num, 2, fee_shunting FROM new_parents
  UNION ALL SELECT statement_num, 4, fee_weighing FROM new_parents
  UNION ALL SELECT statement_num, 5, fee_standing FROM new_parents
  UNION ALL SELECT statement_num, 6, fee_guarding FROM new_parents
)
SELECT 'statements' AS table_name, CASE WHEN trim(stmt_no) <> '' THEN left(stmt_no, 255) END AS statement_num,
  CAST(NULL AS INTEGER) AS cost_id, 'I' AS op FROM inserted
UNION ALL
SELECT 'statements', statement_num, NULL, 'U' FROM (
  SELECT DISTINCT t.statement_id, t.statement_num FROM statements t
  JOIN s ON lower(rtrim(t.statement_num)) = s.doc_key)
UNION ALL
SELECT 'statement_costs', statement_num, cost_id, 'I' FROM fees f
WHERE fee_text IS NOT NULL AND rtrim(fee_text) <> '0'
  AND NOT EXISTS (SELECT 1 FROM statement_costs c WHERE c.statement_id = f.statement_id
                  AND c.cost_id = f.cost_id AND c.amount IS NOT NULL)
UNION ALL
SELECT 'statement_costs', statement_num, cost_id, 'I' FROM new_fees
WHERE fee_text IS NOT NULL AND rtrim(fee_text) <> '0'
