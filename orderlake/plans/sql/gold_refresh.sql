-- uses: sales, batch_outcomes
WITH built AS (
    SELECT sales.* FROM sales JOIN batch_outcomes USING (batch_date) WHERE outcome IN ('published', 'gate_failed')
)
SELECT 'daily_sales_summary' AS mart, order_date AS key_1, category AS key_2, NULL::VARCHAR AS key_3,
       sum(exact_total)::DOUBLE AS revenue, count(DISTINCT order_id) AS total_orders,
       sum(exact_units)::DOUBLE AS units, NULL::VARCHAR AS first_order_date, NULL::VARCHAR AS last_order_date
FROM built WHERE category IS NOT NULL GROUP BY order_date, category
UNION ALL
SELECT 'customer_lifetime_value', customer_id, customer_name, city,
       sum(exact_total)::DOUBLE, count(DISTINCT order_id), NULL, min(order_date), max(order_date)
FROM built WHERE customer_name || city IS NOT NULL GROUP BY customer_id, customer_name, city
UNION ALL
SELECT 'top_products', product_id, product_name, category,
       sum(exact_total)::DOUBLE, NULL, sum(exact_units)::DOUBLE, NULL, NULL
FROM built WHERE product_id || product_name || category IS NOT NULL GROUP BY product_id, product_name, category
