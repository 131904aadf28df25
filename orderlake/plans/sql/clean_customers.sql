-- uses: standard_customers
SELECT batch_date, customer_id, customer_name, email, city, signup_date
FROM standard_customers
WHERE row_seq IN (SELECT min(row_seq) FROM standard_customers GROUP BY batch_date, customer_id)
