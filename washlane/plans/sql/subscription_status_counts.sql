-- Periods that end last for their customer and vehicle, counted as distinct customers by stored flag.
SELECT if(s.is_active = 0, 'Inactive', 'Active') AS subscription_status, count(DISTINCT s.customer_id) AS total_customers
FROM subscription s
JOIN (SELECT customer_id, vehicle_id, max(end_date) AS last_end FROM subscription GROUP BY ALL) l
  ON s.customer_id = l.customer_id AND s.vehicle_id IS NOT DISTINCT FROM l.vehicle_id AND s.end_date = l.last_end
SEMI JOIN wash_customer c ON c.customer_id = s.customer_id
GROUP BY 1 ORDER BY 2
