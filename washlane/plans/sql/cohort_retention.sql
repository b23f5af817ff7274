-- Cohorts by month of first start, and members starting again k months later.
WITH st AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', start_date) AS DATE) AS month
    FROM subscription WHERE customer_id IS NOT NULL
), co AS (
    SELECT customer_id, min(month) AS cohort_month FROM st GROUP BY 1
), sz AS (
    SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1
)
SELECT co.cohort_month,
       CAST(date_diff('month', co.cohort_month, st.month) AS INTEGER) AS months_since,
       count(*) AS customers, any_value(sz.cohort_size) AS cohort_size
FROM st JOIN co ON co.customer_id = st.customer_id JOIN sz ON sz.cohort_month = co.cohort_month
GROUP BY 1, 2
