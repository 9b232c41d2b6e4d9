-- One row per staged statement row and fee column, tagged with the mapping's cost id.
SELECT stmt_no AS statement_no, stmt_created AS version, 1 AS cost_id, fee_usage AS fee_text FROM statement_stage
UNION ALL SELECT stmt_no, stmt_created, 3, fee_placement FROM statement_stage
UNION ALL SELECT stmt_no, stmt_created, 2, fee_shunting FROM statement_stage
UNION ALL SELECT stmt_no, stmt_created, 4, fee_weighing FROM statement_stage
UNION ALL SELECT stmt_no, stmt_created, 5, fee_standing FROM statement_stage
UNION ALL SELECT stmt_no, stmt_created, 6, fee_guarding FROM statement_stage
