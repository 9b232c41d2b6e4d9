-- Each stored statement's total against the sum of its stored fee lines.
WITH l AS (
  SELECT statement_id, count(*) AS lines, sum(amount) AS lines_sum FROM statement_costs GROUP BY 1
)
SELECT s.statement_id, s.total, coalesce(l.lines, 0) AS lines, coalesce(l.lines_sum, 0.0) AS lines_sum,
  s.total - coalesce(l.lines_sum, 0.0) AS diff
FROM statements s LEFT JOIN l ON l.statement_id = s.statement_id
