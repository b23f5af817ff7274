-- Rows of every table (all of them are written back).
SELECT 'province' AS table_name, count(*) AS rows FROM province
UNION ALL SELECT 'city' AS table_name, count(*) AS rows FROM city
UNION ALL SELECT 'wash_customer' AS table_name, count(*) AS rows FROM wash_customer
UNION ALL SELECT 'vehicle_brand' AS table_name, count(*) AS rows FROM vehicle_brand
UNION ALL SELECT 'vehicle_type' AS table_name, count(*) AS rows FROM vehicle_type
UNION ALL SELECT 'vehicle' AS table_name, count(*) AS rows FROM vehicle
UNION ALL SELECT 'store' AS table_name, count(*) AS rows FROM store
UNION ALL SELECT 'service_plan' AS table_name, count(*) AS rows FROM service_plan
UNION ALL SELECT 'payment_method' AS table_name, count(*) AS rows FROM payment_method
UNION ALL SELECT 'payment' AS table_name, count(*) AS rows FROM payment
UNION ALL SELECT 'subscription' AS table_name, count(*) AS rows FROM subscription
UNION ALL SELECT 'visit' AS table_name, count(*) AS rows FROM visit
