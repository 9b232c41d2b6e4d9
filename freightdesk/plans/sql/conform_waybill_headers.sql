-- Every staged waybill row converted to the typed header columns of bills.
SELECT
  CASE WHEN trim(bill_ext_id) <> '' THEN CAST(trim(bill_ext_id) AS INTEGER) END AS ext_bill_id,
  CASE WHEN trim(bill_no) <> '' THEN left(bill_no, 255) END AS bill_num,
  CASE WHEN trim(dep_station) <> '' THEN CAST(trim(dep_station) AS INTEGER) END AS dep_st,
  CASE WHEN trim(dest_station) <> '' THEN CAST(trim(dest_station) AS INTEGER) END AS dest_st,
  CASE WHEN trim(doc_created) <> '' THEN strptime(trim(doc_created), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS bill_create_date,
  CASE WHEN trim(bill_status) <> '' THEN left(bill_status, 255) END AS bill_state,
  CASE WHEN trim(taken_over) <> '' THEN strptime(trim(taken_over), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS take_over_date,
  CASE WHEN trim(arrived) <> '' THEN strptime(trim(arrived), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS arriv_date,
  CASE WHEN trim(released) <> '' THEN strptime(trim(released), ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) END AS raskr_date,
  CASE WHEN trim(consignor_okpo) <> '' THEN CAST(trim(consignor_okpo) AS INTEGER) END AS consignor_okpo,
  CASE WHEN trim(consignor_name) <> '' THEN left(consignor_name, 255) END AS consignor,
  CASE WHEN trim(consignee_okpo) <> '' THEN CAST(trim(consignee_okpo) AS INTEGER) END AS consignee_okpo,
  CASE WHEN trim(consignee_name) <> '' THEN left(consignee_name, 255) END AS consignee,
  CASE WHEN trim(cargo_code) <> '' THEN CAST(trim(cargo_code) AS INTEGER) END AS etcng_id,
  CASE WHEN trim(cargo_weight_kg) <> '' THEN CAST(trim(cargo_weight_kg) AS INTEGER) END AS weight,
  CASE WHEN trim(wagon_count) <> '' THEN CAST(trim(wagon_count) AS INTEGER) END AS car_qtty,
  CASE WHEN trim(dep_freight) <> '' THEN CAST(replace(trim(dep_freight), ',', '.') AS DOUBLE) END AS dep_tarif,
  CASE WHEN trim(dep_vat) <> '' THEN CAST(replace(trim(dep_vat), ',', '.') AS DOUBLE) END AS dep_nds,
  CASE WHEN trim(dep_els_sum) <> '' THEN CAST(trim(dep_els_sum) AS DECIMAL(18, 0)) END AS dep_st_els,
  CASE WHEN trim(arr_vat_total) <> '' THEN CAST(replace(trim(arr_vat_total), ',', '.') AS DOUBLE) END AS dest_nds
FROM bill_stage
