-- uses: standard_customers, standard_products
WITH keyed AS (
    SELECT rule_set, 'customers' AS table_name, row_seq, batch_date, customer_dedupe_on AS wanted,
           ['customer_id', 'customer_name', 'email', 'city', 'signup_date'] AS known,
           [customer_id, customer_name, email, city, signup_date] AS cells
    FROM standard_customers, rule_sets
    UNION ALL
    SELECT rule_set, 'products', row_seq, batch_date, product_dedupe_on,
           ['product_id', 'product_name', 'category', 'unit_price'],
           [product_id, product_name, category, if(unit_price = 0, 0, unit_price)::VARCHAR]
    FROM standard_products, rule_sets
)
SELECT rule_set, table_name, row_seq, batch_date,
       min(row_seq) OVER (
           PARTITION BY rule_set, table_name, batch_date, [cells[list_position(known, entry)] FOR entry IN wanted]
       ) AS kept_row_seq
FROM keyed
WHERE list_has_any(wanted, known)
QUALIFY row_seq > kept_row_seq
