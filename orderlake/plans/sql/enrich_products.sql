-- uses: enrich_orders
SELECT * EXCLUDE (customer_name, city) FROM enrich_orders
