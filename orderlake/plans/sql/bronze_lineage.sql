SELECT 'orders.csv' AS _source_file, batch_date::VARCHAR AS _batch_date,
       count(*) AS row_count, 1::BIGINT AS load_instants
FROM landing_orders
GROUP BY batch_date
