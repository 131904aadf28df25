-- uses: source_cells, text_rules
WITH every_column(table_name, column_name) AS (
    SELECT 'orders', unnest(['order_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'order_ts', 'status'])
    UNION ALL SELECT 'customers', unnest(['customer_id', 'customer_name', 'email', 'city', 'signup_date'])
    UNION ALL SELECT 'products', unnest(['product_id', 'product_name', 'category', 'unit_price'])
), top AS (
    SELECT table_name, column_name, cell AS top_value, count(*) AS top_count
    FROM source_cells WHERE cell IS NOT NULL GROUP BY table_name, column_name, cell
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY top_count DESC, cell) = 1
)
SELECT table_name, column_name, count(row_seq) AS row_count, count(row_seq) - count(cell) AS missing_count,
       count(DISTINCT cell) AS distinct_count,
       count(*) FILTER (trim(cell, (SELECT spaces FROM text_rules)) <> cell) AS padded_count,
       min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
       min(top_value) AS top_value, coalesce(min(top_count), 0) AS top_count
FROM every_column LEFT JOIN source_cells USING (table_name, column_name) LEFT JOIN top USING (table_name, column_name)
GROUP BY table_name, column_name
