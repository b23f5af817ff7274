WITH months AS (SELECT m::DATE AS month FROM range(DATE '2024-02-01', DATE '2025-05-01', INTERVAL 1 MONTH) t(m)),
wash AS (SELECT DISTINCT visit_id, vehicle_id, date_trunc('month', visit_date)::DATE AS month FROM visit),
per_vehicle AS (
    SELECT m.month, w.vehicle_id, count(*) FILTER (w.month < m.month) AS p, count(*) FILTER (w.month = m.month) AS c
    FROM months m JOIN wash w ON w.month IN (m.month, (m.month - INTERVAL 1 MONTH)::DATE)
    GROUP BY m.month, w.vehicle_id
),
labelled AS (
    SELECT v.month, v.vehicle_id,
           CASE WHEN p = 0 OR round((c - p)::DECIMAL(18, 6) / p, 2) >= 0 THEN 'Safe'
                WHEN round((c - p)::DECIMAL(18, 6) / p, 2) <= -0.5 THEN 'High Churn Risk' ELSE 'Low Churn Risk' END AS customer_status
    FROM per_vehicle v
    WHERE EXISTS (SELECT 1 FROM subscription s WHERE s.vehicle_id = v.vehicle_id AND last_day(v.month) >= s.start_date AND last_day(v.month) < s.end_date)
),
fate AS (
    SELECT l.*, NOT EXISTS (SELECT 1 FROM subscription s WHERE s.vehicle_id = l.vehicle_id AND last_day(l.month + INTERVAL 1 MONTH) >= s.start_date
                                                          AND last_day(l.month + INTERVAL 1 MONTH) < s.end_date) AS gone
    FROM labelled l
)
SELECT month, customer_status, count(*) AS vehicles, count(*) FILTER (gone) AS lost, count(*) FILTER (gone) / count(*) AS lost_share
FROM fate GROUP BY month, customer_status
