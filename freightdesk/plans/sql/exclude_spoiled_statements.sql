-- Staged statements whose status is set and not spoiled (case and trailing spaces ignored).
SELECT * FROM statement_stage
WHERE stmt_status IS NOT NULL AND lower(rtrim(stmt_status)) <> 'испорчена'
