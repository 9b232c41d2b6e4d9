-- Stored fee lines of the delivery-and-removal fee.
SELECT cost_line_id, statement_id, amount FROM statement_costs WHERE cost_id = 3
