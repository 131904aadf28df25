-- Amounts are in millionths until the end.
-- uses: sales
WITH weeks AS (
    SELECT order_week, category, product_id,
           (sum(exact_total) * 1000000)::HUGEINT AS revenue, (sum(exact_units) * 1000000)::HUGEINT AS units
    FROM sales
    WHERE product_id IS NOT NULL AND category IS NOT NULL AND order_week IS NOT NULL AND line_total IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT order_week, category, now.revenue AS current, earlier.revenue AS previous,
           (now.units - earlier.units) * earlier.revenue AS scaled,
           sign(scaled) * ((2 * abs(scaled) + earlier.units) // (2 * earlier.units)) AS volume
    FROM weeks now
    FULL JOIN (SELECT * REPLACE (order_week + 7 AS order_week) FROM weeks) earlier
        USING (order_week, category, product_id)
)
SELECT order_week, category,
       coalesce(sum(previous), 0) / 1e6 AS previous_revenue, coalesce(sum(current), 0) / 1e6 AS revenue,
       coalesce(sum(volume), 0) / 1e6 AS volume_effect,
       coalesce(sum(current - previous - volume), 0) / 1e6 AS price_effect,
       coalesce(sum(current) FILTER (previous IS NULL), 0) / 1e6 AS started_effect,
       coalesce(-sum(previous) FILTER (current IS NULL), 0) / 1e6 AS stopped_effect
FROM compared
WHERE order_week <= (SELECT max(order_week) FROM weeks)
GROUP BY order_week, category
