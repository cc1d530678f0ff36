WITH summaries AS (
    SELECT {null_count: count(*) - count(COLUMNS(*)), distinct_count: count(DISTINCT COLUMNS(*)),
            min_value: min(COLUMNS(*))::VARCHAR, max_value: max(COLUMNS(*))::VARCHAR}
    FROM (SELECT * EXCLUDE (source_file, loaded_at) FROM stg_orders)
)
SELECT column_name, unnest(summary) FROM summaries UNPIVOT (summary FOR column_name IN (COLUMNS(*)))
