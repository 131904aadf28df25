-- uses: sales
SELECT order_date, count(*) FILTER (NOT late) AS on_time_rows, sum(if(late, 0, exact_total))::DOUBLE AS on_time_revenue,
       count(*) FILTER (late) AS late_rows, sum(if(late, exact_total, 0))::DOUBLE AS late_revenue,
       (max(batch_date - order_day) FILTER (late))::INT AS max_days_late
FROM (SELECT *, (batch_date - order_day > 3) IS TRUE AS late FROM sales)
GROUP BY ALL
