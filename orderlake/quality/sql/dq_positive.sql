-- uses: typed_orders, standard_products
WITH numbers(table_name, batch_date, column_name, number) AS (
    SELECT 'orders', batch_date, 'quantity', quantity FROM typed_orders
    UNION ALL SELECT 'orders', batch_date, 'unit_price', unit_price FROM typed_orders
    UNION ALL SELECT 'products', batch_date, 'unit_price', unit_price FROM standard_products
)
SELECT table_name, batch_date, 'positive' AS check_name, column_name,
       count(*) AS checked_rows, count(*) FILTER (number <= 0) AS violations, violations = 0 AS passed
FROM numbers
GROUP BY table_name, batch_date, column_name
