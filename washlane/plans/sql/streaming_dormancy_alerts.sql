WITH wash AS (
    SELECT vehicle_id, visit_date::DATE AS day, max(visit_date) AS last_visit FROM visit WHERE vehicle_id IS NOT NULL GROUP BY ALL
),
spell AS (
    SELECT *, day + 31 AS alert_on, lead(day) OVER (PARTITION BY vehicle_id ORDER BY day) AS next_day FROM wash
)
SELECT vehicle_id, alert_on, last_visit, next_day AS returned_on
FROM spell
WHERE coalesce(next_day >= alert_on, true) AND alert_on <= (SELECT max(visit_date)::DATE FROM visit)
  AND vehicle_id IN (SELECT vehicle_id FROM subscription WHERE is_active = 1)
