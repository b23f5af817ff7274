-- Rows before, deleted and after when customers signed up before 2024 are deleted with their dependants.
WITH gc AS (SELECT customer_id FROM wash_customer WHERE created_date < TIMESTAMP '2024-01-01 00:00:00'),
gv AS (SELECT vehicle_id FROM vehicle WHERE customer_id IN (SELECT customer_id FROM gc)),
gp AS (SELECT payment_id FROM payment WHERE customer_id IN (SELECT customer_id FROM gc)),
gs AS (SELECT subscription_id FROM subscription
       WHERE customer_id IN (SELECT customer_id FROM gc) OR vehicle_id IN (SELECT vehicle_id FROM gv)
          OR payment_id IN (SELECT payment_id FROM gp)),
d AS (
    SELECT 'wash_customer' AS table_name, (SELECT count(*) FROM wash_customer) AS rows_before,
           (SELECT count(*) FROM wash_customer WHERE customer_id IN (SELECT customer_id FROM gc)) AS rows_deleted
    UNION ALL SELECT 'vehicle', (SELECT count(*) FROM vehicle),
           (SELECT count(*) FROM vehicle WHERE customer_id IN (SELECT customer_id FROM gc))
    UNION ALL SELECT 'payment', (SELECT count(*) FROM payment),
           (SELECT count(*) FROM payment WHERE customer_id IN (SELECT customer_id FROM gc))
    UNION ALL SELECT 'subscription', (SELECT count(*) FROM subscription),
           (SELECT count(*) FROM subscription WHERE subscription_id IN (SELECT subscription_id FROM gs)
                OR customer_id IN (SELECT customer_id FROM gc) OR vehicle_id IN (SELECT vehicle_id FROM gv)
                OR payment_id IN (SELECT payment_id FROM gp))
    UNION ALL SELECT 'visit', (SELECT count(*) FROM visit),
           (SELECT count(*) FROM visit WHERE subscription_id IN (SELECT subscription_id FROM gs)
                OR vehicle_id IN (SELECT vehicle_id FROM gv))
)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM d
