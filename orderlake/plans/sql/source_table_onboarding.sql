-- uses: text_rules
WITH cleaned AS (
    SELECT ts::DATE AS batch_date, event_id, ts, user_id,
           coalesce(trim(lower(if(list_contains(missing, e.event_type), NULL, e.event_type)), spaces), 'UNKNOWN')
               AS event_type,
           if(isfinite(e.value), e.value, NULL) AS value, if(list_contains(missing, e.props), NULL, e.props) AS props
    FROM events e, text_rules
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ts::DATE, event_id ORDER BY ts, user_id, e.event_type, e.value, e.props) = 1
)
SELECT * FROM cleaned WHERE batch_date NOT IN (SELECT batch_date FROM cleaned WHERE value <= 0)
