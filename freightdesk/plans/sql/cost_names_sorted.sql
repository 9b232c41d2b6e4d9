-- The cost dictionary sorted by name, ties by id.
SELECT cost_id, cost_name FROM cost_names ORDER BY cost_name ASC NULLS LAST, cost_id
