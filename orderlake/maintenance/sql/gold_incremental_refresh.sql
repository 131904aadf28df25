-- uses: sales
SELECT order_date, category, sum(exact_total)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS total_orders, sum(exact_units)::DOUBLE AS total_units,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS action
FROM (SELECT *, batch_date > (SELECT max(batch_date) - 7 FROM landing_orders) AS is_new FROM sales)
WHERE category IS NOT NULL
GROUP BY order_date, category
