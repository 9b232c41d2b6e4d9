-- Distinct staged version texts with the day-first timestamp each denotes.
SELECT version_text,
  CASE WHEN trim(version_text) <> '' THEN strptime(trim(version_text), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS created_at
FROM (SELECT DISTINCT doc_created AS version_text FROM bill_stage WHERE doc_created IS NOT NULL)
