-- Rows that hang on province 8, brand 5, store 7, plan 4 or payment method 3, table by table.
WITH place AS (SELECT city_id FROM city WHERE province_id = 8),
person AS (SELECT customer_id FROM wash_customer WHERE city_id IN (FROM place)),
model AS (SELECT vehicle_type_id FROM vehicle_type WHERE vehicle_brand_id = 5),
car AS (SELECT vehicle_id FROM vehicle WHERE customer_id IN (FROM person) OR vehicle_type_id IN (FROM model)),
shop AS (SELECT store_id FROM store WHERE store_id = 7 OR city_id IN (FROM place)),
bill AS (SELECT payment_id FROM payment WHERE customer_id IN (FROM person) OR payment_method_id = 3),
period AS (SELECT subscription_id FROM subscription WHERE customer_id IN (FROM person) OR vehicle_id IN (FROM car) OR plan_id = 4
           OR payment_id IN (FROM bill) OR store_id IN (FROM shop)),
wash AS (SELECT visit_id FROM visit WHERE subscription_id IN (FROM period) OR vehicle_id IN (FROM car) OR store_id IN (FROM shop)),
counts AS (
    SELECT 'province' AS table_name, (SELECT count(*) FROM province) AS rows_before, (SELECT count(*) FROM province WHERE province_id = 8) AS rows_deleted
    UNION ALL SELECT 'city', (SELECT count(*) FROM city), (SELECT count(*) FROM place)
    UNION ALL SELECT 'wash_customer', (SELECT count(*) FROM wash_customer), (SELECT count(*) FROM person)
    UNION ALL SELECT 'vehicle_brand', (SELECT count(*) FROM vehicle_brand), (SELECT count(*) FROM vehicle_brand WHERE vehicle_brand_id = 5)
    UNION ALL SELECT 'vehicle_type', (SELECT count(*) FROM vehicle_type), (SELECT count(*) FROM model)
    UNION ALL SELECT 'vehicle', (SELECT count(*) FROM vehicle), (SELECT count(*) FROM car)
    UNION ALL SELECT 'store', (SELECT count(*) FROM store), (SELECT count(*) FROM shop)
    UNION ALL SELECT 'service_plan', (SELECT count(*) FROM service_plan), (SELECT count(*) FROM service_plan WHERE plan_id = 4)
    UNION ALL SELECT 'payment_method', (SELECT count(*) FROM payment_method), (SELECT count(*) FROM payment_method WHERE payment_method_id = 3)
    UNION ALL SELECT 'payment', (SELECT count(*) FROM payment), (SELECT count(*) FROM bill)
    UNION ALL SELECT 'subscription', (SELECT count(*) FROM subscription), (SELECT count(*) FROM period)
    UNION ALL SELECT 'visit', (SELECT count(*) FROM visit), (SELECT count(*) FROM wash)
)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM counts
