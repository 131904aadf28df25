-- uses: enrich_orders
WITH counts AS (
    SELECT attribute, label, batch_date, count(*) AS orders
    FROM enrich_orders UNPIVOT INCLUDE NULLS (label FOR attribute IN (status, category, city))
    GROUP BY ALL
), sides AS (
    SELECT attribute, label, d.batch_date, sum(if(c.batch_date = d.batch_date, orders, 0)) AS today,
           sum(if(c.batch_date < d.batch_date, orders, 0)) AS earlier
    FROM counts c JOIN (SELECT DISTINCT batch_date FROM counts) d ON c.batch_date <= d.batch_date
    GROUP BY ALL
), totalled AS (
    SELECT *, (sum(today) OVER day)::BIGINT AS batch_rows, (sum(earlier) OVER day)::BIGINT AS baseline_rows
    FROM sides WINDOW day AS (PARTITION BY attribute, batch_date)
)
SELECT attribute, batch_date, batch_rows, baseline_rows, count(*) FILTER (earlier = 0) AS new_values,
       sum(abs(today / batch_rows - earlier / baseline_rows)) / 2 AS distance
FROM totalled
WHERE baseline_rows > 0
GROUP BY ALL
