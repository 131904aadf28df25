-- Every raw order with its numbers and time read, and whether it is valid under the default rules.
-- uses: order_text, text_rules
WITH stripped AS (
    SELECT order_text.*,
           CASE WHEN regexp_full_match(trim(quantity, spaces), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(trim(quantity, spaces) AS DOUBLE) END AS units,
           CASE WHEN regexp_full_match(trim(unit_price, spaces), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(trim(unit_price, spaces) AS DOUBLE) END AS price,
           CASE WHEN trim(order_ts, spaces) >= '0001' AND regexp_full_match(
                    trim(order_ts, spaces), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?')
                THEN try_cast(trim(order_ts, spaces) AS TIMESTAMP) END AS moment
    FROM order_text, text_rules
), finite AS (
    SELECT * REPLACE (if(isfinite(units), units, NULL) AS units, if(isfinite(price), price, NULL) AS price)
    FROM stripped
)
SELECT row_seq, batch_date, order_id, customer_id, product_id,
       units AS quantity, price AS unit_price, moment AS order_ts,
       if(status IN ('COMPLETED', 'CANCELLED'), status, 'UNKNOWN') AS status,
       moment::DATE::VARCHAR AS order_date, units * price AS line_total,
       finite.status AS delivered_status,
       finite.order_ts IS NOT NULL AND moment IS NULL AS bad_time,
       finite.unit_price IS NOT NULL AND price IS NULL AS bad_price,
       order_id IS NOT NULL AND customer_id IS NOT NULL AND coalesce(units >= 1, false) AS valid
FROM finite
