-- Stored waybills matched by a staged key, with the update columns of the best staged row.
WITH k AS (
  SELECT *,
    CASE WHEN trim(bill_no) <> '' THEN lower(rtrim(bill_no)) END AS doc_key,
    CASE WHEN trim(dep_station) <> '' THEN CAST(trim(dep_station) AS INTEGER) END AS key_st
  FROM bill_stage
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY doc_key, key_st
    ORDER BY doc_created DESC NULLS LAST, dest_station DESC NULLS LAST, bill_status DESC NULLS LAST,
      taken_over DESC NULLS LAST, arrived DESC NULLS LAST, released DESC NULLS LAST,
      consignee_okpo DESC NULLS LAST, consignee_name DESC NULLS LAST, cargo_weight_kg DESC NULLS LAST,
      wagon_count DESC NULLS LAST, dep_freight DESC NULLS LAST, dep_vat DESC NULLS LAST,
      arr_vat_total DESC NULLS LAST) AS rn
  FROM k WHERE doc_key IS NOT NULL AND key_st IS NOT NULL
), best AS (SELECT * FROM ranked WHERE rn = 1)
SELECT b.bill_id,
  CASE WHEN trim(s.dest_station) <> '' THEN CAST(trim(s.dest_station) AS INTEGER) END AS dest_st,
  CASE WHEN trim(s.bill_status) <> '' THEN left(s.bill_status, 255) END AS bill_state,
  CASE WHEN trim(s.taken_over) <> '' THEN strptime(trim(s.taken_over), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS take_over_date,
  CASE WHEN trim(s.arrived) <> '' THEN strptime(trim(s.arrived), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS arriv_date,
  CASE WHEN trim(s.released) <> '' THEN strptime(trim(s.released), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS raskr_date,
  CASE WHEN trim(s.consignee_okpo) <> '' THEN CAST(trim(s.consignee_okpo) AS INTEGER) END AS consignee_okpo,
  CASE WHEN trim(s.consignee_name) <> '' THEN left(s.consignee_name, 255) END AS consignee,
  CASE WHEN trim(s.cargo_weight_kg) <> '' THEN CAST(trim(s.cargo_weight_kg) AS INTEGER) END AS weight,
  CASE WHEN trim(s.wagon_count) <> '' THEN CAST(trim(s.wagon_count) AS INTEGER) END AS car_qtty,
  CASE WHEN trim(s.dep_freight) <> '' THEN CAST(replace(trim(s.dep_freight), ',', '.') AS DOUBLE) END AS dep_tarif,
  CASE WHEN trim(s.dep_vat) <> '' THEN CAST(replace(trim(s.dep_vat), ',', '.') AS DOUBLE) END AS dep_nds,
  CASE WHEN trim(s.arr_vat_total) <> '' THEN CAST(replace(trim(s.arr_vat_total), ',', '.') AS DOUBLE) END AS dest_nds
FROM bills b JOIN best s ON lower(rtrim(b.bill_num)) = s.doc_key AND b.dep_st = s.key_st
