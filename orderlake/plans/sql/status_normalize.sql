-- uses: typed_orders
SELECT row_seq, raw.status AS delivered, typed.status
FROM landing_orders raw JOIN typed_orders typed USING (row_seq)
