-- Violations per table and rule over the key, not-null, check, length and foreign-key audits.
WITH pk AS (
WITH k AS (
    SELECT 'province' AS t, province_id AS k FROM province UNION ALL
    SELECT 'city', city_id FROM city UNION ALL
    SELECT 'wash_customer', customer_id FROM wash_customer UNION ALL
    SELECT 'vehicle_brand', vehicle_brand_id FROM vehicle_brand UNION ALL
    SELECT 'vehicle_type', vehicle_type_id FROM vehicle_type UNION ALL
    SELECT 'vehicle', vehicle_id FROM vehicle UNION ALL
    SELECT 'store', store_id FROM store UNION ALL
    SELECT 'service_plan', plan_id FROM service_plan UNION ALL
    SELECT 'payment_method', payment_method_id FROM payment_method UNION ALL
    SELECT 'payment', payment_id FROM payment UNION ALL
    SELECT 'subscription', subscription_id FROM subscription UNION ALL
    SELECT 'visit', visit_id FROM visit
)
SELECT t AS table_name, t || '_pkey' AS constraint_name, k AS row_key, count(*) AS occurrences
FROM k GROUP BY t, k HAVING k IS NULL OR count(*) > 1
), nn AS (
SELECT 'province' AS table_name, 'province_province_name_not_null' AS constraint_name, province_id AS row_key FROM province WHERE province_name IS NULL
UNION ALL SELECT 'city', 'city_city_name_not_null', city_id FROM city WHERE city_name IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_address_not_null', customer_id FROM wash_customer WHERE address IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_gender_not_null', customer_id FROM wash_customer WHERE gender IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_date_of_birth_not_null', customer_id FROM wash_customer WHERE date_of_birth IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_phone_number_not_null', customer_id FROM wash_customer WHERE phone_number IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_email_not_null', customer_id FROM wash_customer WHERE email IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_password_not_null', customer_id FROM wash_customer WHERE password IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_picture_url_not_null', customer_id FROM wash_customer WHERE picture_url IS NULL
UNION ALL SELECT 'wash_customer', 'wash_customer_created_date_not_null', customer_id FROM wash_customer WHERE created_date IS NULL
UNION ALL SELECT 'vehicle_brand', 'vehicle_brand_vehicle_brand_name_not_null', vehicle_brand_id FROM vehicle_brand WHERE vehicle_brand_name IS NULL
UNION ALL SELECT 'vehicle', 'vehicle_license_plate_not_null', vehicle_id FROM vehicle WHERE license_plate IS NULL
UNION ALL SELECT 'vehicle', 'vehicle_color_not_null', vehicle_id FROM vehicle WHERE color IS NULL
UNION ALL SELECT 'store', 'store_address_not_null', store_id FROM store WHERE address IS NULL
UNION ALL SELECT 'service_plan', 'service_plan_max_visit_per_month_not_null', plan_id FROM service_plan WHERE max_visit_per_month IS NULL
UNION ALL SELECT 'service_plan', 'service_plan_description_not_null', plan_id FROM service_plan WHERE description IS NULL
UNION ALL SELECT 'payment_method', 'payment_method_payment_method_not_null', payment_method_id FROM payment_method WHERE payment_method IS NULL
UNION ALL SELECT 'subscription', 'subscription_start_date_not_null', subscription_id FROM subscription WHERE start_date IS NULL
UNION ALL SELECT 'subscription', 'subscription_end_date_not_null', subscription_id FROM subscription WHERE end_date IS NULL
UNION ALL SELECT 'subscription', 'subscription_is_active_not_null', subscription_id FROM subscription WHERE is_active IS NULL
UNION ALL SELECT 'visit', 'visit_visit_date_not_null', visit_id FROM visit WHERE visit_date IS NULL
UNION ALL SELECT 'visit', 'visit_rating_not_null', visit_id FROM visit WHERE rating IS NULL
UNION ALL SELECT 'visit', 'visit_feedback_not_null', visit_id FROM visit WHERE feedback IS NULL
), ck AS (
SELECT 'wash_customer' AS table_name, 'wash_customer_gender_check' AS constraint_name, customer_id AS row_key
FROM wash_customer WHERE gender NOT IN ('M', 'F')
UNION ALL SELECT 'wash_customer', 'wash_customer_date_of_birth_check', customer_id FROM wash_customer
WHERE date_of_birth > DATE '2007-06-11'
UNION ALL SELECT 'service_plan', 'service_plan_max_visit_per_month_check', plan_id FROM service_plan
WHERE max_visit_per_month NOT IN (4, 8, 12, 100)
UNION ALL SELECT 'subscription', 'subscription_is_active_check', subscription_id FROM subscription
WHERE is_active NOT BETWEEN 0 AND 1
UNION ALL SELECT 'visit', 'visit_rating_check', visit_id FROM visit WHERE rating NOT BETWEEN 1 AND 5
), ln AS (
SELECT 'province' AS table_name, 'province_province_name_length' AS constraint_name, province_id AS row_key FROM province WHERE length(province_name) > 50
UNION ALL
SELECT 'city' AS table_name, 'city_city_name_length' AS constraint_name, city_id AS row_key FROM city WHERE length(city_name) > 50
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_first_name_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(first_name) > 50
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_last_name_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(last_name) > 50
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_address_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(address) > 255
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_gender_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(gender) > 1
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_phone_number_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(phone_number) > 20
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_email_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(email) > 50
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_password_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(password) > 50
UNION ALL
SELECT 'wash_customer' AS table_name, 'wash_customer_picture_url_length' AS constraint_name, customer_id AS row_key FROM wash_customer WHERE length(picture_url) > 100
UNION ALL
SELECT 'vehicle_brand' AS table_name, 'vehicle_brand_vehicle_brand_name_length' AS constraint_name, vehicle_brand_id AS row_key FROM vehicle_brand WHERE length(vehicle_brand_name) > 50
UNION ALL
SELECT 'vehicle_type' AS table_name, 'vehicle_type_vehicle_type_length' AS constraint_name, vehicle_type_id AS row_key FROM vehicle_type WHERE length(vehicle_type) > 50
UNION ALL
SELECT 'vehicle' AS table_name, 'vehicle_license_plate_length' AS constraint_name, vehicle_id AS row_key FROM vehicle WHERE length(license_plate) > 10
UNION ALL
SELECT 'vehicle' AS table_name, 'vehicle_color_length' AS constraint_name, vehicle_id AS row_key FROM vehicle WHERE length(color) > 20
UNION ALL
SELECT 'store' AS table_name, 'store_address_length' AS constraint_name, store_id AS row_key FROM store WHERE length(address) > 255
UNION ALL
SELECT 'service_plan' AS table_name, 'service_plan_plan_name_length' AS constraint_name, plan_id AS row_key FROM service_plan WHERE length(plan_name) > 50
UNION ALL
SELECT 'service_plan' AS table_name, 'service_plan_description_length' AS constraint_name, plan_id AS row_key FROM service_plan WHERE length(description) > 255
UNION ALL
SELECT 'payment_method' AS table_name, 'payment_method_payment_method_length' AS constraint_name, payment_method_id AS row_key FROM payment_method WHERE length(payment_method) > 50
UNION ALL
SELECT 'visit' AS table_name, 'visit_notes_length' AS constraint_name, visit_id AS row_key FROM visit WHERE length(notes) > 255
UNION ALL
SELECT 'visit' AS table_name, 'visit_feedback_length' AS constraint_name, visit_id AS row_key FROM visit WHERE length(feedback) > 255
), fk AS (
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
), v AS (
    SELECT table_name, constraint_name, row_key FROM pk
    UNION ALL SELECT table_name, constraint_name, row_key FROM nn
    UNION ALL SELECT table_name, constraint_name, row_key FROM ck
    UNION ALL SELECT table_name, constraint_name, row_key FROM ln
    UNION ALL SELECT table_name, constraint_name, row_key FROM fk
)
SELECT table_name, constraint_name, count(*) AS violations FROM v GROUP BY 1, 2
