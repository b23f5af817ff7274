-- Dense keys from 1 in sign-up order, ties by customer id.
SELECT customer_id, row_number() OVER (ORDER BY created_date, customer_id) AS new_id FROM wash_customer
