-- uses: typed_orders, raw_batches, clean_orders, clean_customers, clean_products
WITH kept(table_name, batch_date, kept_rows) AS (
    SELECT 'orders', batch_date, count(*) FROM clean_orders GROUP BY ALL
    UNION ALL SELECT 'customers', batch_date, count(*) FROM clean_customers GROUP BY ALL
    UNION ALL SELECT 'products', batch_date, count(*) FROM clean_products GROUP BY ALL
), rejected AS (
    SELECT 'orders' AS table_name, batch_date, count(*) AS invalid,
           count(*) FILTER (order_id IS NULL OR customer_id IS NULL) AS keyless
    FROM typed_orders WHERE NOT valid GROUP BY ALL
)
SELECT table_name, batch_date, raw_rows AS rows_in, coalesce(keyless, 0) AS dropped_null_key,
       coalesce(invalid - keyless, 0) AS dropped_quantity,
       raw_rows - coalesce(invalid, 0) - coalesce(kept_rows, 0) AS dropped_duplicate,
       coalesce(kept_rows, 0) AS rows_out
FROM raw_batches LEFT JOIN kept USING (table_name, batch_date) LEFT JOIN rejected USING (table_name, batch_date)
