-- Statement groups whose latest rows are all spoiled, noting an older unspoiled version.
WITH s AS (
  SELECT lower(rtrim(stmt_no)) AS doc_key, stmt_created AS v,
    (stmt_status IS NULL OR lower(rtrim(stmt_status)) = 'испорчена') AS spoiled
  FROM statement_stage WHERE stmt_no IS NOT NULL AND stmt_created IS NOT NULL
), m AS (SELECT doc_key, max(v) AS latest_version FROM s GROUP BY 1)
SELECT m.doc_key, m.latest_version,
  EXISTS (SELECT 1 FROM s o WHERE o.doc_key = m.doc_key AND NOT o.spoiled AND o.v < m.latest_version) AS older_unspoiled
FROM m
WHERE NOT EXISTS (SELECT 1 FROM s l WHERE l.doc_key = m.doc_key AND l.v = m.latest_version AND NOT l.spoiled)
