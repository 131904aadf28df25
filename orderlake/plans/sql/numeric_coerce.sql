-- uses: typed_orders
SELECT row_seq, raw.quantity AS delivered, typed.quantity
FROM landing_orders raw JOIN typed_orders typed USING (row_seq)
