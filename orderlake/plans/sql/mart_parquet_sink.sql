-- uses: top_products
SELECT * FROM top_products
