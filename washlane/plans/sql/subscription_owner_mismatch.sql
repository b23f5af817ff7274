-- Subscriptions whose customer is not the registered owner of the vehicle.
SELECT s.subscription_id, s.vehicle_id, s.customer_id AS subscription_customer_id,
       v.customer_id AS owner_customer_id, s.start_date
FROM subscription s JOIN vehicle v ON v.vehicle_id = s.vehicle_id
WHERE s.customer_id IS NOT NULL AND v.customer_id IS NOT NULL AND s.customer_id <> v.customer_id
