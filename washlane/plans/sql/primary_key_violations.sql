-- Repeated or NULL first-column keys per table, with the number of rows holding them.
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
