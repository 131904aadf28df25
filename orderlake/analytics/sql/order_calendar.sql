-- Every date from the first to the last batch of orders.
SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS sales_day FROM landing_orders
