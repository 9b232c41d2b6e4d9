-- Stored statements matched by staged number, with update columns of the best staged row.
WITH k AS (
  SELECT *, CASE WHEN trim(stmt_no) <> '' THEN lower(rtrim(stmt_no)) END AS doc_key
  FROM statement_stage
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY doc_key
    ORDER BY stmt_created DESC NULLS LAST, stmt_status DESC NULLS LAST, payer_okpo DESC NULLS LAST,
      payer_name DESC NULLS LAST, fee_total DESC NULLS LAST) AS rn
  FROM k WHERE doc_key IS NOT NULL
), best AS (SELECT * FROM ranked WHERE rn = 1)
SELECT s.statement_id,
  CASE WHEN trim(b.stmt_status) <> '' THEN left(b.stmt_status, 255) END AS pu_state,
  CASE WHEN trim(b.payer_okpo) <> '' THEN CAST(trim(b.payer_okpo) AS INTEGER) END AS payer_okpo,
  CASE WHEN trim(b.payer_name) <> '' THEN left(b.payer_name, 255) END AS payer,
  CASE WHEN trim(b.fee_total) <> '' THEN CAST(replace(trim(b.fee_total), ',', '.') AS DOUBLE) END AS total
FROM statements s JOIN best b ON lower(rtrim(s.statement_num)) = b.doc_key
