-- uses: order_text, typed_orders
SELECT * FROM order_text WHERE row_seq IN (SELECT row_seq FROM typed_orders WHERE quantity >= 1)
