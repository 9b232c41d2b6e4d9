-- Staged waybill rows that occur two or more times (all 26 cells equal, NULL equal to NULL).
SELECT bill_no, doc_created AS version, wagon_no AS car_no, count(*) AS copies
FROM bill_stage
GROUP BY bill_ext_id, bill_no, dep_station, dest_station, doc_created, bill_status, taken_over,
  arrived, released, consignor_okpo, consignor_name, consignee_okpo, consignee_name, cargo_code,
  cargo_weight_kg, wagon_count, dep_freight, dep_vat, dep_els_sum, arr_vat_total, wagon_no,
  owner_type_code, owner_okpo, owner_name, loaded_weight_kg, remark
HAVING count(*) > 1
