-- However the records arrive, the stream ends where one batch load of them all would.
SELECT * FROM {{stage_raw_orders}}
