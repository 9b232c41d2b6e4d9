-- Lines of stored fees that differ from the latest unspoiled staged ones: the first takes the staged amount, others go.
WITH s AS (
  SELECT *, CASE WHEN trim(stmt_no) <> '' THEN lower(rtrim(stmt_no)) END AS doc_key
  FROM statement_stage
), m AS (
  SELECT lower(rtrim(stmt_no)) AS g, max(stmt_created) AS v
  FROM s WHERE stmt_no IS NOT NULL AND stmt_created IS NOT NULL GROUP BY 1
), latest AS (
  SELECT s.* FROM s JOIN m ON lower(rtrim(s.stmt_no)) = m.g AND s.stmt_created = m.v
  WHERE s.stmt_status IS NOT NULL AND lower(rtrim(s.stmt_status)) <> 'испорчена'
), fees AS (
  SELECT doc_key, unnest([1, 3, 2, 4, 5, 6]) AS cost_id,
    unnest([fee_usage, fee_placement, fee_shunting, fee_weighing, fee_standing, fee_guarding]) AS fee_text
  FROM latest
), staged AS (
  SELECT doc_key, cost_id,
    max(CASE WHEN trim(fee_text) <> '' THEN CAST(replace(trim(fee_text), ',', '.') AS DOUBLE) ELSE 0 END) AS staged
  FROM fees GROUP BY ALL
), stored AS (
  SELECT statement_id, cost_id, sum(amount) AS stored FROM statement_costs
  WHERE amount IS NOT NULL GROUP BY ALL
), drift AS (
  SELECT t.statement_id, c.cost_id, c.stored, s.staged
  FROM statements t JOIN staged s ON lower(rtrim(t.statement_num)) = s.doc_key
  JOIN stored c ON c.statement_id = t.statement_id AND c.cost_id = s.cost_id
  WHERE abs(c.stored - s.staged) >= 0.005
), lines AS (
  SELECT c.cost_line_id, c.amount, d.staged, min(cost_line_id) OVER (PARTITION BY c.statement_id, c.cost_id) AS first_id
  FROM statement_costs c JOIN drift d ON c.statement_id = d.statement_id AND c.cost_id = d.cost_id
)
SELECT cost_line_id, CASE WHEN cost_line_id = first_id THEN 'U' ELSE 'D' END AS op, amount AS old_amount,
  CASE WHEN cost_line_id = first_id THEN staged END AS new_amount
FROM lines WHERE cost_line_id <> first_id OR amount IS NULL OR abs(amount - staged) >= 0.005
