-- Waybills merged into the newest of their business key, and wagons that move there or repeat a number.
WITH merged AS (
  SELECT bill_id, first_value(bill_id) OVER key AS kept, count(*) OVER (PARTITION BY lower(rtrim(bill_num)), dep_st) AS copies
  FROM bills WHERE trim(bill_num) <> '' AND dep_st IS NOT NULL
  WINDOW key AS (PARTITION BY lower(rtrim(bill_num)), dep_st ORDER BY bill_create_date DESC NULLS LAST, bill_id)
), wagons AS (
  SELECT bill_car_id, kept, c.bill_id <> kept AS moved, c.car_num IS NOT NULL AND row_number() OVER (
    PARTITION BY kept, car_num ORDER BY c.bill_id <> kept, bill_car_id) > 1 AS repeated
  FROM bill_cars c JOIN merged m ON m.bill_id = c.bill_id AND copies > 1
)
SELECT 'bills' AS table_name, bill_id AS row_id, 'D' AS op, kept AS kept_bill_id FROM merged WHERE bill_id <> kept
UNION ALL
SELECT 'bill_cars', bill_car_id, CASE WHEN repeated THEN 'D' ELSE 'U' END, kept FROM wagons WHERE moved OR repeated
