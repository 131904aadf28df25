-- uses: enrich_orders, batch_outcomes
SELECT enrich_orders.*
FROM enrich_orders JOIN batch_outcomes USING (batch_date)
WHERE outcome IN ('published', 'gate_failed')
