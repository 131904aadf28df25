-- uses: enrich_orders
SELECT * EXCLUDE (product_name, category) FROM enrich_orders
