-- uses: clean_orders, clean_customers, clean_products
WITH with_customer AS (
    SELECT o.batch_date, order_id, customer_id, customer_name, city, c.batch_date AS customer_snapshot, product_id
    FROM clean_orders o LEFT JOIN clean_customers c USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY o.batch_date, order_id ORDER BY c.batch_date > o.batch_date, abs(c.batch_date - o.batch_date)) = 1
), with_product AS (
    SELECT o.*, product_name, category, p.batch_date AS product_snapshot
    FROM with_customer o LEFT JOIN clean_products p USING (product_id)
    QUALIFY row_number() OVER (
        PARTITION BY o.batch_date, order_id ORDER BY p.batch_date > o.batch_date, abs(p.batch_date - o.batch_date)) = 1
)
SELECT * FROM with_product
WHERE customer_snapshot IS DISTINCT FROM batch_date
   OR (product_id IS NOT NULL AND product_snapshot IS DISTINCT FROM batch_date)
