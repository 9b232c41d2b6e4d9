-- Waybill groups whose text-order latest version is not the date-order latest one.
WITH s AS (
  SELECT lower(rtrim(bill_no)) AS doc_key, doc_created AS v,
    CASE WHEN trim(doc_created) <> '' THEN strptime(trim(doc_created), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS ts
  FROM bill_stage WHERE bill_no IS NOT NULL AND doc_created IS NOT NULL
), g AS (
  SELECT doc_key, max(v) AS text_latest, max(ts) AS typed_latest FROM s GROUP BY doc_key
)
SELECT doc_key, text_latest, typed_latest FROM g
WHERE typed_latest IS NOT NULL AND trim(text_latest) <> ''
  AND strptime(trim(text_latest), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) <> typed_latest
