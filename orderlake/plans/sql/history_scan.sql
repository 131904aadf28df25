-- uses: file_records
SELECT batch_date, file_name, record_no,
       named[1] AS order_id, named[2] AS customer_id, named[3] AS product_id, named[4] AS quantity,
       named[5] AS unit_price, named[6] AS order_ts, named[7] AS status,
       named[8] AS channel, named[9] AS gift_note, named[10] AS coupon_code
FROM file_records
WHERE shape IN ('ok', 'short')
