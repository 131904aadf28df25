-- uses: typed_orders
SELECT row_seq, raw.order_ts AS delivered, typed.order_ts, bad_time AS unreadable
FROM landing_orders raw JOIN typed_orders typed USING (row_seq)
