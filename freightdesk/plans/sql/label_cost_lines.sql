-- Every stored fee line with its cost name (NULL when the id is NULL or unknown).
SELECT c.cost_line_id, c.statement_id, c.cost_id, c.amount, n.cost_name
FROM statement_costs c LEFT JOIN cost_names n ON n.cost_id = c.cost_id
