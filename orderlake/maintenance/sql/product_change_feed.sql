-- uses: clean_products
WITH listed AS (
    SELECT *, true AS present FROM clean_products WHERE product_id IS NOT NULL
), days AS (
    SELECT batch_date, lead(batch_date) OVER (ORDER BY batch_date) AS next_date
    FROM landing_products GROUP BY batch_date
), earlier AS (
    SELECT listed.* REPLACE (next_date AS batch_date)
    FROM listed JOIN days USING (batch_date) WHERE next_date IS NOT NULL
)
SELECT batch_date, product_id,
       CASE WHEN o.present IS NULL THEN 'insert' WHEN n.present IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.product_name AS old_product_name, n.product_name AS new_product_name,
       o.category AS old_category, n.category AS new_category,
       o.unit_price AS old_unit_price, n.unit_price AS new_unit_price
FROM earlier o FULL JOIN listed n USING (batch_date, product_id)
WHERE (o.present, o.product_name, o.category, o.unit_price)
      IS DISTINCT FROM (n.present, n.product_name, n.category, n.unit_price)
