-- uses: typed_orders
SELECT row_seq, quantity, unit_price, line_total FROM typed_orders
