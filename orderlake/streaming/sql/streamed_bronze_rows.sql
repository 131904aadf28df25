-- What streamed Bronze holds besides each row's file name: the delivered rows, with empty text as null.
SELECT row_seq, batch_date, nullif(COLUMNS(* EXCLUDE (row_seq, batch_date)), '') FROM landing_orders
