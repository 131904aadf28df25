-- One row per raw row and source column, with the row's own id.
-- uses: order_text, customer_text, product_text
SELECT 'orders' AS table_name, *
FROM (SELECT *, order_id AS record_id FROM order_text) UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (order_id, customer_id, product_id, quantity, unit_price, order_ts, status))
UNION ALL
SELECT 'customers', *
FROM (SELECT *, customer_id AS record_id FROM customer_text) UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (customer_id, customer_name, email, city, signup_date))
UNION ALL
SELECT 'products', *
FROM (SELECT *, product_id AS record_id FROM product_text) UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (product_id, product_name, category, unit_price))
