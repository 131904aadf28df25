-- uses: facts, customer_text, product_text
WITH used AS (
    SELECT *, unnest(['customer', 'product']) AS dimension, unnest([customer_id, product_id]) AS orphan_id FROM facts
), listed(dimension, orphan_id, batch_date) AS (
    SELECT 'customer', customer_id, batch_date FROM customer_text
    UNION SELECT 'product', product_id, batch_date FROM product_text
)
SELECT dimension, orphan_id, count(*) AS order_rows,
       sum(if(status = 'COMPLETED', exact_total, 0))::DOUBLE AS completed_revenue,
       min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date,
       EXISTS (FROM listed l WHERE l.dimension = used.dimension AND l.orphan_id = used.orphan_id) AS known_elsewhere
FROM used ANTI JOIN listed USING (dimension, orphan_id, batch_date)
WHERE orphan_id IS NOT NULL
GROUP BY dimension, orphan_id
