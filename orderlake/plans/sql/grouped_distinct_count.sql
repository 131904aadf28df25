-- uses: clean_orders
SELECT order_date, status, count(*) AS order_rows, count(DISTINCT order_id) AS total_orders
FROM clean_orders
GROUP BY ALL
