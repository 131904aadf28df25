-- uses: typed_orders
SELECT row_seq, batch_date, order_ts, order_date FROM typed_orders
