-- Subscription rows of customers owning more than one vehicle.
WITH owners AS (
    SELECT customer_id FROM vehicle WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING count(*) > 1
)
SELECT customer_id, count(*) AS total_subscriptions
FROM subscription
WHERE customer_id IN (SELECT customer_id FROM owners)
  AND customer_id IN (SELECT customer_id FROM wash_customer)
GROUP BY customer_id ORDER BY customer_id
