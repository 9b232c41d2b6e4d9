-- Fee cells whose raw text is set and does not read '0' once trailing spaces go.
WITH f AS (
  SELECT stmt_no AS statement_no, stmt_created AS version, 1 AS cost_id, fee_usage AS fee_text FROM statement_stage
  UNION ALL SELECT stmt_no, stmt_created, 3, fee_placement FROM statement_stage
  UNION ALL SELECT stmt_no, stmt_created, 2, fee_shunting FROM statement_stage
  UNION ALL SELECT stmt_no, stmt_created, 4, fee_weighing FROM statement_stage
  UNION ALL SELECT stmt_no, stmt_created, 5, fee_standing FROM statement_stage
  UNION ALL SELECT stmt_no, stmt_created, 6, fee_guarding FROM statement_stage
)
SELECT * FROM f WHERE fee_text IS NOT NULL AND rtrim(fee_text) <> '0'
