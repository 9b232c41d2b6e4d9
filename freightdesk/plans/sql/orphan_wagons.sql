-- Stored wagons whose waybill id is NULL or not stored.
SELECT c.bill_car_id, c.bill_id, c.car_num
FROM bill_cars c LEFT JOIN bills b ON b.bill_id = c.bill_id
WHERE b.bill_id IS NULL
