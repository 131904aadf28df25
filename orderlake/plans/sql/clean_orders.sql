-- uses: typed_orders
SELECT batch_date, order_id, customer_id, product_id, quantity, unit_price, order_ts, status, order_date, line_total
FROM typed_orders
WHERE row_seq IN (SELECT min(row_seq) FROM typed_orders WHERE valid GROUP BY batch_date, order_id)
