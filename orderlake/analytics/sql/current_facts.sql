-- Each order's fact row from its newest batch.
-- uses: facts
SELECT * FROM facts QUALIFY batch_date = max(batch_date) OVER (PARTITION BY order_id)
