WITH incoming AS {{stage_raw_orders}}
SELECT *, CASE WHEN row_id IN (SELECT row_id FROM stg_orders) THEN 'replaced' ELSE 'inserted' END AS action
FROM incoming
UNION ALL BY NAME
SELECT * EXCLUDE (loaded_at), 'kept' AS action
FROM stg_orders ANTI JOIN incoming USING (row_id)
