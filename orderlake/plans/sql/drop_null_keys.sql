-- uses: order_text
SELECT * FROM order_text WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
