-- every covered day of every car, of which only the first subscription is rightful
WITH covers AS (
  SELECT s.subscription_id, s.plan_id, s.start_date, upper(regexp_replace(license_plate, '\s', '', 'g')) AS plate_key,
         unnest(range(s.start_date, s.end_date, INTERVAL 1 DAY)) AS day
  FROM subscription s JOIN vehicle USING (vehicle_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY plate_key, day ORDER BY start_date, subscription_id) > 1 AS double FROM covers)
SELECT subscription_id, plate_key, count(*) AS days, count(*) FILTER (double) AS double_days,
       CAST(any_value(CAST(price AS HUGEINT)) * count(*) FILTER (double) // count(*) AS HUGEINT) AS overcharge
FROM ranked LEFT JOIN service_plan USING (plan_id) GROUP BY subscription_id, plate_key HAVING count(*) FILTER (double) > 0
