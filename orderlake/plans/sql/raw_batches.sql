-- The number of raw rows in each drop.
SELECT 'orders' AS table_name, batch_date, count(*) AS raw_rows FROM landing_orders GROUP BY ALL
UNION ALL SELECT 'customers', batch_date, count(*) FROM landing_customers GROUP BY ALL
UNION ALL SELECT 'products', batch_date, count(*) FROM landing_products GROUP BY ALL
