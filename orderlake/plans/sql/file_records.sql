-- Each record with its shape and, if it is readable, the values under the ten known header names.
-- uses: split_file_lines
SELECT batch_date, file_name, r.record_no, r.line_text,
       CASE WHEN r.fields IS NULL OR h.fields IS NULL THEN 'broken'
            WHEN len(r.fields) > len(h.fields) THEN 'long'
            WHEN len(r.fields) < len(h.fields) THEN 'short' ELSE 'ok' END AS shape,
       CASE WHEN len(r.fields) <= len(h.fields) THEN [
           nullif(r.fields[list_position(h.fields, wanted)], '')
           FOR wanted IN ['order_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'order_ts', 'status',
                          'channel', 'gift_note', 'coupon_code']
       ] END AS named
FROM split_file_lines r JOIN split_file_lines h USING (batch_date, file_name)
WHERE r.record_no > 0 AND h.record_no = 0
