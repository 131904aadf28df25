-- uses: sales
SELECT order_date, category, sum(exact_total)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS total_orders, sum(exact_units)::DOUBLE AS total_units
FROM sales
WHERE category IS NOT NULL
GROUP BY ALL
