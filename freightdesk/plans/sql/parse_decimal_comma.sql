-- Distinct fee and total texts with the number each denotes (decimal comma).
WITH t AS (
  SELECT fee_usage AS fee_text FROM statement_stage
  UNION SELECT fee_placement FROM statement_stage
  UNION SELECT fee_shunting FROM statement_stage
  UNION SELECT fee_weighing FROM statement_stage
  UNION SELECT fee_standing FROM statement_stage
  UNION SELECT fee_guarding FROM statement_stage
  UNION SELECT fee_total FROM statement_stage
)
SELECT fee_text,
  CASE WHEN trim(fee_text) <> '' THEN CAST(replace(trim(fee_text), ',', '.') AS DOUBLE) END AS amount
FROM t WHERE fee_text IS NOT NULL
