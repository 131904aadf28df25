-- uses: sales
SELECT grouping(order_week, category, city)::INT AS level, order_week, category, city,
       sum(exact_total)::DOUBLE AS revenue, sum(exact_units)::DOUBLE AS units,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS buyers
FROM sales
GROUP BY CUBE (order_week, category, city)
HAVING count(*) > 0
