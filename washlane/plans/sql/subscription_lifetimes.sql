-- product-limit estimate over chains of periods at most 7 days apart
WITH s AS (
  SELECT *, start_date > max(end_date) OVER (PARTITION BY vehicle_id ORDER BY start_date, subscription_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 7 AS anew
  FROM subscription WHERE vehicle_id IS NOT NULL AND start_date <= DATE '2025-06-11'),
chained AS (SELECT *, count(*) FILTER (anew) OVER (PARTITION BY vehicle_id ORDER BY start_date, subscription_id) AS life FROM s),
lives AS (SELECT first(plan_id ORDER BY start_date, subscription_id) AS plan_id, count(*) AS length,
                 max(end_date) + 7 <= DATE '2025-06-11' AS over FROM chained GROUP BY vehicle_id, life),
counted AS (
  SELECT p.plan_id, k.period, count(*) FILTER (over AND length >= period OR NOT over AND length > period) AS at_risk,
         count(*) FILTER (over AND length = period) AS ended
  FROM lives p, (SELECT unnest(range(1, (SELECT max(length) + 1 FROM lives))) AS period) k GROUP BY ALL)
SELECT plan_id, CAST(period AS INT) AS period, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY plan_id ORDER BY period) AS survival
FROM counted WHERE at_risk > 0
