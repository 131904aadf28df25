-- uses: clean_orders, clean_customers, clean_products
SELECT o.*, c.customer_name, c.city, p.product_name, p.category
FROM clean_orders o
LEFT JOIN clean_customers c ON c.batch_date = o.batch_date AND c.customer_id = o.customer_id
LEFT JOIN clean_products p ON p.batch_date = o.batch_date AND p.product_id IS NOT DISTINCT FROM o.product_id
