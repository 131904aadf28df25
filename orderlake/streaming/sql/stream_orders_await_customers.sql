-- uses: clean_orders, clean_customers
SELECT o.batch_date, order_id, o.customer_id, customer_name, city, (c.batch_date - o.batch_date)::INT AS wait_days
FROM clean_orders o
LEFT JOIN clean_customers c ON c.customer_id = o.customer_id AND c.batch_date BETWEEN o.batch_date AND o.batch_date + 3
QUALIFY row_number() OVER (PARTITION BY o.batch_date, order_id ORDER BY c.batch_date) = 1
