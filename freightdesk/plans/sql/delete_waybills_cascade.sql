-- Rows removed with waybills created before 2011-03-01: the waybills and their wagons.
WITH gone AS (SELECT bill_id FROM bills WHERE bill_create_date < TIMESTAMP '2011-03-01 00:00:00')
SELECT 'bills' AS table_name, bill_id AS row_id FROM gone
UNION ALL
SELECT 'bill_cars', c.bill_car_id FROM bill_cars c WHERE c.bill_id IN (SELECT bill_id FROM gone)
