-- The changed rules require a product id, so no replayed date can fail the gate.
-- uses: typed_orders, batch_outcomes, published_facts
WITH still_valid AS (
    SELECT * FROM typed_orders WHERE valid AND product_id IS NOT NULL AND quantity >= 2
), replayed AS (
    SELECT batch_date FROM batch_outcomes WHERE outcome <> 'missing_input'
    EXCEPT SELECT batch_date FROM still_valid WHERE bad_time OR bad_price
), stored AS (
    SELECT batch_date, status, exact_total, true AS was, batch_date NOT IN (FROM replayed) AS stays
    FROM published_facts
    UNION ALL
    SELECT batch_date, if(delivered_status = 'REFUNDED', 'REFUNDED', status),
           coalesce(line_total, 0)::DECIMAL(38, 6), false, true
    FROM still_valid JOIN replayed USING (batch_date)
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY batch_date, order_id)
)
SELECT batch_date, status, count(*) FILTER (was) AS rows_before, count(*) FILTER (stays) AS rows_after,
       sum(if(was, exact_total, 0))::DOUBLE AS amount_before, sum(if(stays, exact_total, 0))::DOUBLE AS amount_after
FROM stored
GROUP BY ALL
