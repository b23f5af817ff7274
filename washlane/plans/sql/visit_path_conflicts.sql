-- Visits whose vehicle differs from their subscription's vehicle.
SELECT DISTINCT v.visit_id, v.subscription_id, v.vehicle_id AS visit_vehicle_id,
       s.vehicle_id AS subscription_vehicle_id
FROM visit v JOIN subscription s ON s.subscription_id = v.subscription_id
WHERE v.vehicle_id IS NOT NULL AND s.vehicle_id IS NOT NULL AND v.vehicle_id <> s.vehicle_id
