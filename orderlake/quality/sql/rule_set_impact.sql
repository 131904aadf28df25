-- uses: typed_orders, source_cells
WITH incomplete AS (
    SELECT rule_set, row_seq
    FROM source_cells JOIN rule_sets ON list_contains(drop_null_columns, column_name)
    WHERE table_name = 'orders' AND cell IS NULL
), kept AS (
    SELECT rule_set, batch_date, quantity, line_total,
           if(list_contains(valid_status_values, delivered_status), delivered_status, 'UNKNOWN') AS status
    FROM typed_orders JOIN rule_sets ON quantity >= min_quantity ANTI JOIN incomplete USING (rule_set, row_seq)
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY rule_set, batch_date, order_id)
)
SELECT rule_set, batch_date, status, count(*) AS order_rows, sum(quantity::DECIMAL(38, 6))::DOUBLE AS units,
       sum(coalesce(line_total, 0)::DECIMAL(38, 6))::DOUBLE AS amount
FROM kept
GROUP BY ALL
