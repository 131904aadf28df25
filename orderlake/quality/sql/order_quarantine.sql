-- uses: typed_orders, order_text
SELECT raw.*,
       CASE WHEN typed.order_id IS NULL THEN 'missing_order_id'
            WHEN typed.customer_id IS NULL THEN 'missing_customer_id'
            WHEN order_text.quantity IS NULL THEN 'missing_quantity'
            WHEN typed.quantity IS NULL THEN 'unreadable_quantity'
            WHEN typed.quantity < 1 THEN 'below_min_quantity' ELSE 'duplicate' END AS reason,
       min(if(valid, row_seq, NULL)) OVER (PARTITION BY typed.batch_date, typed.order_id) AS kept_row_seq
FROM landing_orders raw JOIN order_text USING (row_seq) JOIN typed_orders typed USING (row_seq)
QUALIFY row_seq IS DISTINCT FROM kept_row_seq
