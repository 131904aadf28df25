-- uses: typed_orders, clean_products, batch_outcomes
WITH judged AS (
    SELECT *, product_id IS NULL OR bad_time OR bad_price AS faulty
    FROM typed_orders JOIN batch_outcomes USING (batch_date)
    WHERE valid AND outcome <> 'missing_input'
), stored AS (
    SELECT judged.*, category, if(status = 'COMPLETED', coalesce(line_total, 0), 0)::DECIMAL(38, 6) AS earned
    FROM judged LEFT JOIN clean_products USING (batch_date, product_id)
    WHERE row_seq IN (SELECT min(row_seq) FROM judged WHERE NOT faulty GROUP BY batch_date, order_id)
)
SELECT batch_date,
       CASE outcome WHEN 'published' THEN 'kept' WHEN 'missing_input' THEN 'refused' ELSE 'recovered' END AS action,
       (SELECT count(*) FROM judged j WHERE j.batch_date = b.batch_date AND faulty) AS quarantined_rows,
       (SELECT count(*) FROM stored s WHERE s.batch_date = b.batch_date) AS fact_rows,
       (SELECT coalesce(sum(earned), 0)::DOUBLE FROM stored s WHERE s.batch_date = b.batch_date) AS completed_revenue,
       (SELECT coalesce(sum(earned), 0)::DOUBLE FROM stored s
        WHERE order_ts::DATE = b.batch_date AND category IS NOT NULL AND s.outcome = 'published')
           AS gold_revenue_before,
       (SELECT coalesce(sum(earned), 0)::DOUBLE FROM stored s
        WHERE order_ts::DATE = b.batch_date AND category IS NOT NULL) AS gold_revenue_after
FROM batch_outcomes b
WHERE batch_date IN (SELECT batch_date FROM landing_orders)
