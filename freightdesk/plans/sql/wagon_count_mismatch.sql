-- Stored waybills whose declared wagon count differs from their stored wagons.
WITH w AS (SELECT bill_id, count(*) AS wagons FROM bill_cars GROUP BY bill_id)
SELECT b.bill_id, b.car_qtty, coalesce(w.wagons, 0) AS wagons
FROM bills b LEFT JOIN w ON w.bill_id = b.bill_id
WHERE b.car_qtty IS NOT NULL AND b.car_qtty <> coalesce(w.wagons, 0)
