-- Fact rows with exact amounts, a null line total counting as 0, and with the order's day and week as dates.
-- uses: enrich_orders
SELECT *, coalesce(line_total, 0)::DECIMAL(38, 6) AS exact_total, quantity::DECIMAL(38, 6) AS exact_units,
       order_ts::DATE AS order_day, date_trunc('week', order_ts)::DATE AS order_week
FROM enrich_orders
