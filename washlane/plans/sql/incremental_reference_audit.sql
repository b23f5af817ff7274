WITH pay AS (SELECT *, date_trunc('month', payment_date)::DATE AS m FROM payment),
sub AS (SELECT *, date_trunc('month', start_date)::DATE AS m FROM subscription),
wash AS (SELECT *, date_trunc('month', visit_date)::DATE AS m FROM visit),
span AS (SELECT min(m) AS a, max(m) AS b FROM (SELECT m FROM pay UNION ALL SELECT m FROM sub UNION ALL SELECT m FROM wash)),
months AS (SELECT unnest(generate_series(a, b, INTERVAL 1 MONTH))::DATE AS month FROM span),
parent AS (  -- when each id was first received
    SELECT 'payment' AS t, payment_id AS k, min(coalesce(m, a)) AS got FROM pay, span GROUP BY k
    UNION ALL SELECT 'subscription', subscription_id, min(coalesce(m, a)) FROM sub, span GROUP BY subscription_id
    UNION ALL SELECT 'wash_customer', customer_id, any_value(a) FROM wash_customer, span GROUP BY customer_id
    UNION ALL SELECT 'vehicle', vehicle_id, any_value(a) FROM vehicle, span GROUP BY vehicle_id
    UNION ALL SELECT 'store', store_id, any_value(a) FROM store, span GROUP BY store_id
    UNION ALL SELECT 'service_plan', plan_id, any_value(a) FROM service_plan, span GROUP BY plan_id
    UNION ALL SELECT 'payment_method', payment_method_id, any_value(a) FROM payment_method, span GROUP BY payment_method_id
),
ref AS (
    SELECT 'payment_customer_id_fkey' AS c, 'wash_customer' AS t, customer_id AS k, m FROM pay
    UNION ALL SELECT 'payment_payment_method_id_fkey', 'payment_method', payment_method_id, m FROM pay
    UNION ALL SELECT 'subscription_customer_id_fkey', 'wash_customer', customer_id, m FROM sub
    UNION ALL SELECT 'subscription_vehicle_id_fkey', 'vehicle', vehicle_id, m FROM sub
    UNION ALL SELECT 'subscription_plan_id_fkey', 'service_plan', plan_id, m FROM sub
    UNION ALL SELECT 'subscription_payment_id_fkey', 'payment', payment_id, m FROM sub
    UNION ALL SELECT 'subscription_store_id_fkey', 'store', store_id, m FROM sub
    UNION ALL SELECT 'visit_subscription_id_fkey', 'subscription', subscription_id, m FROM wash
    UNION ALL SELECT 'visit_vehicle_id_fkey', 'vehicle', vehicle_id, m FROM wash
    UNION ALL SELECT 'visit_store_id_fkey', 'store', store_id, m FROM wash
),
dated AS (
    SELECT ref.c, coalesce(ref.m, a) AS m, got, count(*) AS n
    FROM span, ref LEFT JOIN parent ON parent.t = ref.t AND parent.k = ref.k WHERE ref.k IS NOT NULL GROUP BY ALL
)
SELECT month, names.c AS constraint_name, coalesce(sum(n) FILTER (m <= month), 0) AS checked,
       coalesce(sum(n) FILTER (m <= month AND (got IS NULL OR got > month)), 0) AS broken
FROM months CROSS JOIN (SELECT DISTINCT c FROM ref) names LEFT JOIN dated ON dated.c = names.c
GROUP BY month, names.c
