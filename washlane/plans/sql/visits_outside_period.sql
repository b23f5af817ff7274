-- Visits dated outside their subscription's period and the whole days they are off by.
WITH v AS (
    SELECT DISTINCT visit_id, subscription_id, visit_date FROM visit
)
SELECT v.visit_id, v.subscription_id, v.visit_date, s.start_date, s.end_date,
       CAST(CASE WHEN v.visit_date < CAST(s.start_date AS TIMESTAMP)
                 THEN date_diff('day', s.start_date, CAST(v.visit_date AS DATE))
                 ELSE date_diff('day', s.end_date, CAST(v.visit_date AS DATE)) + 1 END AS INTEGER) AS days_off
FROM v JOIN subscription s ON s.subscription_id = v.subscription_id
WHERE v.visit_date < CAST(s.start_date AS TIMESTAMP) OR v.visit_date >= CAST(s.end_date AS TIMESTAMP)
