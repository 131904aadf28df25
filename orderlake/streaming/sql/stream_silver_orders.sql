-- uses: enrich_orders
SELECT * FROM enrich_orders
