-- Fee line totals per cost id (NULL a group of its own), named from the dictionary.
WITH g AS (
  SELECT cost_id, count(*) AS lines, sum(amount) AS amount_sum,
    count(*) FILTER (WHERE amount IS NULL) AS null_amounts
  FROM statement_costs GROUP BY cost_id
)
SELECT g.cost_id, n.cost_name, g.lines, g.amount_sum, g.null_amounts
FROM g LEFT JOIN cost_names n ON n.cost_id = g.cost_id
