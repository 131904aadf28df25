-- uses: sales
SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_ts) AS basket, product_id
FROM sales
WHERE product_id IS NOT NULL AND order_ts IS NOT NULL
