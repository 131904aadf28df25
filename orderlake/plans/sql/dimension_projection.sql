-- uses: clean_customers
SELECT batch_date, customer_id, customer_name, city FROM clean_customers
