-- How far each calendar date gets in the daily run.
-- uses: raw_batches, strict_parse_check, dq_gate
SELECT day AS batch_date,
       CASE WHEN (SELECT count(*) FROM raw_batches WHERE batch_date = day) < 3 THEN 'missing_input'
            WHEN day IN (SELECT batch_date FROM strict_parse_check WHERE NOT passed) THEN 'parse_failed'
            WHEN day IN (SELECT batch_date FROM dq_gate WHERE NOT passed) THEN 'gate_failed'
            ELSE 'published' END AS outcome
FROM (SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS day FROM raw_batches)
