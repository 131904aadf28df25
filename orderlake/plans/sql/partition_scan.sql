SELECT * FROM landing_orders WHERE batch_date = (SELECT max(batch_date) FROM landing_orders)
