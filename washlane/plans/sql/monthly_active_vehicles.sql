-- Visiting and subscribed vehicles per month from 2024-01 to 2025-07.
WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM range(DATE '2024-01-01', DATE '2025-08-01', INTERVAL 1 MONTH) t(m)
)
SELECT months.month,
       (SELECT count(DISTINCT vehicle_id) FROM visit
        WHERE visit_date >= months.month AND visit_date < months.month + INTERVAL 1 MONTH) AS visiting_vehicles,
       (SELECT count(DISTINCT vehicle_id) FROM subscription
        WHERE start_date <= last_day(months.month) AND end_date >= months.month) AS subscribed_vehicles
FROM months
