-- Mean and longest gap in days between consecutive washes of each vehicle.
WITH v AS (
    SELECT DISTINCT visit_id, vehicle_id, visit_date FROM visit
    WHERE vehicle_id IS NOT NULL AND visit_date IS NOT NULL
), g AS (
    SELECT vehicle_id, visit_date,
           date_diff('microsecond', lag(visit_date) OVER (PARTITION BY vehicle_id ORDER BY visit_date), visit_date)
               AS gap
    FROM v
)
SELECT vehicle_id, count(*) AS visits, min(visit_date) AS first_visit, max(visit_date) AS last_visit,
       date_diff('microsecond', min(visit_date), max(visit_date)) / 86400000000.0 / (count(*) - 1) AS mean_gap_days,
       coalesce(max(gap), 0) / 86400000000.0 AS max_gap_days
FROM g GROUP BY vehicle_id HAVING count(*) >= 2
