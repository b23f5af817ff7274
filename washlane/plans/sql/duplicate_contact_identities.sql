-- Emails, trimmed and lower-cased, shared by two or more customers.
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, count(*) AS customers,
       list_sort(list(customer_id)) AS customer_ids, min(created_date) AS first_created
FROM wash_customer WHERE email IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
