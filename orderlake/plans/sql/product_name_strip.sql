-- uses: standard_products
SELECT row_seq, raw.product_name AS delivered, tidy.product_name
FROM landing_products raw JOIN standard_products tidy USING (row_seq)
