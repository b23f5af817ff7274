-- One row per child row whose non-NULL reference names no parent row.
SELECT 'city' AS table_name, 'city_province_id_fkey' AS constraint_name, city_id AS row_key, province_id AS ref_key FROM city WHERE province_id IS NOT NULL AND province_id NOT IN (SELECT province_id FROM province WHERE province_id IS NOT NULL)
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_city_id_fkey' AS constraint_name, customer_id AS row_key, city_id AS ref_key FROM wash_customer WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city WHERE city_id IS NOT NULL)
UNION ALL
SELECT 'vehicle_type' AS table_name, 'vehicle_type_vehicle_brand_id_fkey' AS constraint_name, vehicle_type_id AS row_key, vehicle_brand_id AS ref_key FROM vehicle_type WHERE vehicle_brand_id IS NOT NULL AND vehicle_brand_id NOT IN (SELECT vehicle_brand_id FROM vehicle_brand WHERE vehicle_brand_id IS NOT NULL)
UNION ALL
SELECT 'vehicle' AS table_name, 'vehicle_customer_id_fkey' AS constraint_name, vehicle_id AS row_key, customer_id AS ref_key FROM vehicle WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM wash_customer WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'vehicle' AS table_name, 'vehicle_vehicle_type_id_fkey' AS constraint_name, vehicle_id AS row_key, vehicle_type_id AS ref_key FROM vehicle WHERE vehicle_type_id IS NOT NULL AND vehicle_type_id NOT IN (SELECT vehicle_type_id FROM vehicle_type WHERE vehicle_type_id IS NOT NULL)
UNION ALL
SELECT 'store' AS table_name, 'store_city_id_fkey' AS constraint_name, store_id AS row_key, city_id AS ref_key FROM store WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city WHERE city_id IS NOT NULL)
UNION ALL
SELECT 'payment' AS table_name, 'payment_customer_id_fkey' AS constraint_name, payment_id AS row_key, customer_id AS ref_key FROM payment WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM wash_customer WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'payment' AS table_name, 'payment_payment_method_id_fkey' AS constraint_name, payment_id AS row_key, payment_method_id AS ref_key FROM payment WHERE payment_method_id IS NOT NULL AND payment_method_id NOT IN (SELECT payment_method_id FROM payment_method WHERE payment_method_id IS NOT NULL)
UNION ALL
SELECT 'subscription' AS table_name, 'subscription_customer_id_fkey' AS constraint_name, subscription_id AS row_key, customer_id AS ref_key FROM subscription WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM wash_customer WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'subscription' AS table_name, 'subscription_vehicle_id_fkey' AS constraint_name, subscription_id AS row_key, vehicle_id AS ref_key FROM subscription WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicle WHERE vehicle_id IS NOT NULL)
UNION ALL
SELECT 'subscription' AS table_name, 'subscription_plan_id_fkey' AS constraint_name, subscription_id AS row_key, plan_id AS ref_key FROM subscription WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM service_plan WHERE plan_id IS NOT NULL)
UNION ALL
SELECT 'subscription' AS table_name, 'subscription_payment_id_fkey' AS constraint_name, subscription_id AS row_key, payment_id AS ref_key FROM subscription WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT payment_id FROM payment WHERE payment_id IS NOT NULL)
UNION ALL
SELECT 'subscription' AS table_name, 'subscription_store_id_fkey' AS constraint_name, subscription_id AS row_key, store_id AS ref_key FROM subscription WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'visit' AS table_name, 'visit_subscription_id_fkey' AS constraint_name, visit_id AS row_key, subscription_id AS ref_key FROM visit WHERE subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM subscription WHERE subscription_id IS NOT NULL)
UNION ALL
SELECT 'visit' AS table_name, 'visit_vehicle_id_fkey' AS constraint_name, visit_id AS row_key, vehicle_id AS ref_key FROM visit WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicle WHERE vehicle_id IS NOT NULL)
UNION ALL
SELECT 'visit' AS table_name, 'visit_store_id_fkey' AS constraint_name, visit_id AS row_key, store_id AS ref_key FROM visit WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL)
