-- Net change log of one waybill load: inserted headers, other matched stored headers,
-- and wagons inserted under stored or newly inserted waybills.
WITH s AS (
  SELECT *,
    CASE WHEN trim(bill_no) <> '' THEN lower(rtrim(bill_no)) END AS doc_key,
    CASE WHEN trim(dep_station) <> '' THEN CAST(trim(dep_station) AS INTEGER) END AS key_st
  FROM bill_stage
), m AS (
  SELECT lower(rtrim(bill_no)) AS g, max(doc_created) AS v
  FROM s WHERE bill_no IS NOT NULL AND doc_created IS NOT NULL GROUP BY 1
), latest AS (
  SELECT s.* FROM s JOIN m ON lower(rtrim(s.bill_no)) = m.g AND s.doc_created = m.v
  WHERE s.bill_no IS NOT NULL
), fresh AS (
  SELECT l.* FROM latest l LEFT JOIN bills b
    ON lower(rtrim(b.bill_num)) = l.doc_key AND b.dep_st = l.key_st
  WHERE b.bill_id IS NULL
), inserted AS (
  SELECT DISTINCT doc_key, key_st,
    bill_ext_id, bill_no, dep_station, dest_station, doc_created, bill_status, taken_over, arrived,
    released, consignor_okpo, consignor_name, consignee_okpo, consignee_name, cargo_code,
    cargo_weight_kg, wagon_count, dep_freight, dep_vat, dep_els_sum, arr_vat_total
  FROM fresh
), inserted_rows AS (
  SELECT doc_key, key_st, bill_num, key_st AS dep_st
  FROM (SELECT DISTINCT doc_key, key_st,
          CASE WHEN trim(bill_no) <> '' THEN left(bill_no, 255) END AS bill_num,
          CASE WHEN trim(bill_ext_id) <> '' THEN CAST(trim(bill_ext_id) AS INTEGER) END AS a,
          CASE WHEN trim(dest_station) <> '' THEN CAST(trim(dest_station) AS INTEGER) END AS b,
          CASE WHEN trim(doc_created) <> '' THEN strptime(trim(doc_created), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS c,
          CASE WHEN trim(bill_status) <> '' THEN left(bill_status, 255) END AS d,
          CASE WHEN trim(taken_over) <> '' THEN strptime(trim(taken_over), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS e,
          CASE WHEN trim(arrived) <> '' THEN strptime(trim(arrived), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS f,
          CASE WHEN trim(released) <> '' THEN strptime(trim(released), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS g,
          CASE WHEN trim(consignor_okpo) <> '' THEN CAST(trim(consignor_okpo) AS INTEGER) END AS h,
          CASE WHEN trim(consignor_name) <> '' THEN left(consignor_name, 255) END AS i,
          CASE WHEN trim(consignee_okpo) <> '' THEN CAST(trim(consignee_okpo) AS INTEGER) END AS j,
          CASE WHEN trim(consignee_name) <> '' THEN left(consignee_name, 255) END AS k,
          CASE WHEN trim(cargo_code) <> '' THEN CAST(trim(cargo_code) AS INTEGER) END AS l,
          CASE WHEN trim(cargo_weight_kg) <> '' THEN CAST(trim(cargo_weight_kg) AS INTEGER) END AS m,
          CASE WHEN trim(wagon_count) <> '' THEN CAST(trim(wagon_count) AS INTEGER) END AS n,
          CASE WHEN trim(dep_freight) <> '' THEN CAST(replace(trim(dep_freight), ',', '.') AS DOUBLE) END AS o,
          CASE WHEN trim(dep_vat) <> '' THEN CAST(replace(trim(dep_vat), ',', '.') AS DOUBLE) END AS p,
          CASE WHEN trim(dep_els_sum) <> '' THEN CAST(trim(dep_els_sum) AS DECIMAL(18, 0)) END AS q,
          CASE WHEN trim(arr_vat_total) <> '' THEN CAST(replace(trim(arr_vat_total), ',', '.') AS DOUBLE) END AS r
        FROM inserted)
), matched_stored AS (
  SELECT DISTINCT b.bill_id, b.bill_num, b.dep_st FROM bills b
  JOIN s ON lower(rtrim(b.bill_num)) = s.doc_key AND b.dep_st = s.key_st
), stored_pairs AS (
  SELECT b.bill_num, b.dep_st,
    CASE WHEN trim(l.wagon_no) <> '' THEN CAST(trim(l.wagon_no) AS INTEGER) END AS car_num, b.bill_id
  FROM latest l JOIN bills b ON lower(rtrim(b.bill_num)) = l.doc_key AND b.dep_st = l.key_st
), new_pairs AS (
  SELECT i.bill_num, i.dep_st,
    CASE WHEN trim(l.wagon_no) <> '' THEN CAST(trim(l.wagon_no) AS INTEGER) END AS car_num
  FROM latest l JOIN inserted_rows i ON i.doc_key = l.doc_key AND i.key_st = l.key_st
)
SELECT 'bills' AS table_name, bill_num, dep_st, CAST(NULL AS INTEGER) AS car_num, 'I' AS op FROM inserted_rows
UNION ALL
SELECT 'bills', bill_num, dep_st, NULL, 'U' FROM matched_stored
UNION ALL
SELECT 'bill_cars', p.bill_num, p.dep_st, p.car_num, 'I' FROM stored_pairs p
WHERE NOT EXISTS (SELECT 1 FROM bill_cars c WHERE c.bill_id = p.bill_id AND c.car_num = p.car_num)
UNION ALL
SELECT 'bill_cars', bill_num, dep_st, car_num, 'I' FROM new_pairs
