-- uses: clean_orders
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM clean_orders
GROUP BY ALL
