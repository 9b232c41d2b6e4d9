-- Waybill business keys held by two or more stored rows.
SELECT lower(rtrim(bill_num)) AS doc_key, dep_st, count(*) AS rows,
  min(bill_id) AS min_bill_id, max(bill_id) AS max_bill_id
FROM bills
WHERE bill_num IS NOT NULL AND dep_st IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
