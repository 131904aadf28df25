-- uses: returned_orders, sales
WITH purchases AS (SELECT * FROM sales QUALIFY batch_date = min(batch_date) OVER (PARTITION BY order_id))
SELECT r.*, p.order_id AS purchase_id, p.order_ts AS purchase_ts
FROM returned_orders r
LEFT JOIN purchases p ON p.customer_id = r.customer_id AND p.product_id = r.product_id
                     AND p.order_ts < return_ts AND p.order_ts >= return_ts - INTERVAL 720 HOUR
QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY p.order_ts DESC, p.order_id) = 1
