-- months of the visit history before and after the late deliveries
WITH first_received AS (SELECT visit_id, min(received_on) AS day FROM visit_delivery GROUP BY visit_id),
counted AS (
  SELECT DISTINCT v.visit_id, CAST(date_trunc('month', v.visit_date) AS DATE) AS month,
         coalesce(f.day >= DATE '2025-07-01', false) AS late
  FROM visit v LEFT JOIN first_received f USING (visit_id))
SELECT month, count(*) FILTER (NOT late) AS visits_before, count(*) FILTER (late) AS visits_added,
       count(*) AS visits_after, count(*) FILTER (late) > 0 AS rewritten
FROM counted GROUP BY month
