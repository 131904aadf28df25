-- Values are whole millionths, so their quartiles are exact in floating point.
-- uses: sales
WITH valued AS (
    SELECT *, (exact_total * 1000000)::DOUBLE AS micros FROM sales WHERE line_total IS NOT NULL
), ranges AS (
    SELECT product_id, quantile_cont(micros, [0.25, 0.5, 0.75]) AS q FROM valued GROUP BY ALL HAVING count(*) >= 20
)
SELECT batch_date, order_id, product_id, exact_total::DOUBLE AS line_total,
       q[1] / 1e6 AS q1, q[2] / 1e6 AS median_total, q[3] / 1e6 AS q3, if(micros > q[3], 'high', 'low') AS side
FROM valued JOIN ranges USING (product_id)
WHERE greatest(micros - q[3], q[1] - micros) > 5 * (q[3] - q[1])
