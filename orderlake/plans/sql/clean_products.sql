-- uses: standard_products
SELECT batch_date, product_id, product_name, category, unit_price
FROM standard_products
WHERE row_seq IN (SELECT min(row_seq) FROM standard_products GROUP BY batch_date, product_id)
