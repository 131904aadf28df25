-- uses: file_records
SELECT batch_date, file_name, record_no, shape,
       named[1] AS order_id, named[2] AS customer_id, named[3] AS product_id, named[4] AS quantity,
       named[5] AS unit_price, named[6] AS order_ts, named[7] AS status,
       if(named IS NULL, line_text, NULL) AS corrupt_record
FROM file_records
