-- The extracts with empty text as null.
SELECT row_id, load_date, nullif(COLUMNS(* EXCLUDE (row_id, load_date)), '')
FROM customer_extracts
