-- Starts, vehicles and list-price revenue per plan and month of start.
SELECT CAST(date_trunc('month', s.start_date) AS DATE) AS month, s.plan_id, p.plan_name,
       count(*) AS starts, count(DISTINCT s.vehicle_id) AS vehicles,
       CAST(sum(p.price) AS DECIMAL(29, 0)) AS list_revenue
FROM subscription s JOIN service_plan p ON p.plan_id = s.plan_id
GROUP BY 1, 2, 3
