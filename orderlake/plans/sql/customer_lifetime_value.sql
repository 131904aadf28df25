-- uses: sales
SELECT customer_id, customer_name, city, sum(exact_total)::DOUBLE AS lifetime_revenue,
       count(DISTINCT order_id) AS total_orders,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM sales
WHERE customer_name IS NOT NULL AND city IS NOT NULL
GROUP BY ALL
