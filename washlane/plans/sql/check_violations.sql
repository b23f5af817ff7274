-- One row per row and broken check rule (NULL values pass).
SELECT 'wash_customer' AS table_name, 'wash_customer_gender_check' AS constraint_name, customer_id AS row_key
FROM wash_customer WHERE gender NOT IN ('M', 'F')
UNION ALL SELECT 'wash_customer', 'wash_customer_date_of_birth_check', customer_id FROM wash_customer
WHERE date_of_birth > DATE '2007-06-11'
UNION ALL SELECT 'service_plan', 'service_plan_max_visit_per_month_check', plan_id FROM service_plan
WHERE max_visit_per_month NOT IN (4, 8, 12, 100)
UNION ALL SELECT 'subscription', 'subscription_is_active_check', subscription_id FROM subscription
WHERE is_active NOT BETWEEN 0 AND 1
UNION ALL SELECT 'visit', 'visit_rating_check', visit_id FROM visit WHERE rating NOT BETWEEN 1 AND 5
