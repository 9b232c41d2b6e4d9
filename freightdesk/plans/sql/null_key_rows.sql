-- Latest waybill rows whose business key has a blank number or blank/NULL station.
WITH s AS (
  SELECT * FROM bill_stage WHERE bill_no IS NOT NULL AND doc_created IS NOT NULL
), m AS (
  SELECT lower(rtrim(bill_no)) AS doc_key, max(doc_created) AS v FROM s GROUP BY 1
), latest AS (
  SELECT s.* FROM s JOIN m ON lower(rtrim(s.bill_no)) = m.doc_key AND s.doc_created = m.v
)
SELECT bill_no, dep_station, count(*) AS rows
FROM latest
WHERE trim(bill_no) = '' OR dep_station IS NULL OR trim(dep_station) = ''
GROUP BY bill_no, dep_station
