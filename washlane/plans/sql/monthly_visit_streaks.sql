-- Runs of consecutive calendar months with at least one wash, per vehicle.
WITH m AS (
    SELECT DISTINCT vehicle_id, year(visit_date) * 12 + month(visit_date) - 1 AS mi FROM visit
    WHERE vehicle_id IS NOT NULL AND visit_date IS NOT NULL
), r AS (
    SELECT vehicle_id, mi, mi - row_number() OVER (PARTITION BY vehicle_id ORDER BY mi) AS run FROM m
), s AS (
    SELECT vehicle_id, run, count(*) AS len, min(mi) AS start_mi, max(mi) AS end_mi FROM r GROUP BY 1, 2
), b AS (
    SELECT vehicle_id, sum(len) AS active_months, count(*) AS streaks, max(len) AS longest,
           max(end_mi) AS last_mi FROM s GROUP BY 1
)
SELECT b.vehicle_id, CAST(b.active_months AS INTEGER) AS active_months, CAST(b.streaks AS INTEGER) AS streaks,
       CAST(b.longest AS INTEGER) AS longest_streak,
       make_date(CAST((SELECT min(start_mi) FROM s WHERE s.vehicle_id = b.vehicle_id AND s.len = b.longest) // 12 AS BIGINT),
                 CAST((SELECT min(start_mi) FROM s WHERE s.vehicle_id = b.vehicle_id AND s.len = b.longest) % 12 + 1 AS BIGINT),
                 1) AS longest_start,
       make_date(CAST(b.last_mi // 12 AS BIGINT), CAST(b.last_mi % 12 + 1 AS BIGINT), 1) AS last_active_month
FROM b
