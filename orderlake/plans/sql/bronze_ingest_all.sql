WITH records AS (
    SELECT 'orders' AS table_name, batch_date, row_seq,
           [order_id, customer_id, product_id, quantity, unit_price, order_ts, status] AS delivered
    FROM landing_orders
    UNION ALL
    SELECT 'customers', batch_date, row_seq, [customer_id, customer_name, email, city, signup_date]
    FROM landing_customers
    UNION ALL
    SELECT 'products', batch_date, row_seq, [product_id, product_name, category, unit_price]
    FROM landing_products
)
SELECT table_name, batch_date, row_number() OVER (PARTITION BY table_name, batch_date ORDER BY row_seq) AS line_no,
       table_name || '.csv' AS source_file, [nullif(field, '') FOR field IN delivered] AS fields
FROM records
