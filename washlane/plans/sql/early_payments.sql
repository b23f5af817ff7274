-- Payments made at least 1 day before the earliest start of the periods they pay for, per month and method.
WITH starts AS (
    SELECT payment_id, min(start_date) AS first_start FROM subscription
    WHERE payment_id IS NOT NULL AND start_date IS NOT NULL GROUP BY payment_id
), paid AS (
    SELECT p.*, date_diff('day', CAST(p.payment_date AS DATE), s.first_start) AS lead_days
    FROM (SELECT DISTINCT payment_id, payment_date, payment_method_id, amount FROM payment
          WHERE payment_date IS NOT NULL) p
    JOIN starts s ON s.payment_id = p.payment_id
), per AS (
    SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, payment_method_id, count(*) AS payments,
           count(*) FILTER (WHERE lead_days >= 1) AS early_payments,
           coalesce(sum(amount) FILTER (WHERE lead_days >= 1), 0) AS early_amount,
           avg(lead_days) FILTER (WHERE lead_days >= 1) AS avg_lead_days
    FROM paid GROUP BY 1, 2
)
SELECT per.month, per.payment_method_id, m.payment_method, per.payments, per.early_payments, per.early_amount,
       per.avg_lead_days
FROM per LEFT JOIN payment_method m ON m.payment_method_id = per.payment_method_id
