-- uses: published_facts
WITH exported AS (
    SELECT *
    FROM published_facts, (VALUES (1), (2)) runs(refresh_no), (VALUES ('parquet'), ('csv')) formats(file_format)
    WHERE status = 'COMPLETED' AND (refresh_no = 2 OR batch_date <= (SELECT max(batch_date) - 7 FROM landing_orders))
)
SELECT refresh_no, file_format, 'daily_sales_summary' AS mart, order_date AS key_1, category AS key_2,
       NULL::VARCHAR AS key_3, sum(exact_total)::DOUBLE AS revenue, count(DISTINCT order_id) AS total_orders,
       sum(exact_units)::DOUBLE AS units, NULL::VARCHAR AS first_order_date, NULL::VARCHAR AS last_order_date
FROM exported WHERE category IS NOT NULL GROUP BY refresh_no, file_format, order_date, category
UNION ALL
SELECT refresh_no, file_format, 'customer_lifetime_value', customer_id, customer_name, city,
       sum(exact_total)::DOUBLE, count(DISTINCT order_id), NULL, min(order_date), max(order_date)
FROM exported WHERE customer_name || city IS NOT NULL
GROUP BY refresh_no, file_format, customer_id, customer_name, city
UNION ALL
SELECT refresh_no, file_format, 'top_products', product_id, product_name, category,
       sum(exact_total)::DOUBLE, NULL, sum(exact_units)::DOUBLE, NULL, NULL
FROM exported WHERE product_id || product_name || category IS NOT NULL
GROUP BY refresh_no, file_format, product_id, product_name, category
