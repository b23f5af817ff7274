-- Share of subscriptions ended by 2025-06-11 renewed by another start from end-3 to end+7 days.
WITH e AS (
    SELECT subscription_id, vehicle_id, plan_id, end_date FROM subscription
    WHERE vehicle_id IS NOT NULL AND plan_id IS NOT NULL AND end_date <= DATE '2025-06-11'
), r AS (
    SELECT e.*, EXISTS (SELECT 1 FROM subscription s
                        WHERE s.vehicle_id = e.vehicle_id AND s.subscription_id <> e.subscription_id
                          AND s.start_date BETWEEN e.end_date - INTERVAL 3 DAY AND e.end_date + INTERVAL 7 DAY)
               AS renewed
    FROM e
)
SELECT CAST(date_trunc('month', end_date) AS DATE) AS end_month, plan_id, count(*) AS ended,
       count(*) FILTER (WHERE renewed) AS renewed,
       CAST(count(*) FILTER (WHERE renewed) AS DOUBLE) / count(*) AS renewal_rate
FROM r GROUP BY 1, 2
