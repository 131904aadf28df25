-- uses: typed_orders
SELECT order_id AS return_id, customer_id, product_id, order_ts AS return_ts,
       -quantity AS returned_units, -line_total AS refund
FROM typed_orders
WHERE order_id || customer_id || product_id || order_date IS NOT NULL AND status = 'COMPLETED' AND quantity < 0
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date, row_seq) = 1
