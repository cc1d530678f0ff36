WITH measures AS (
    SELECT *, stg_rows = fact_rows AS same_size
    FROM {{dq_row_counts}}
    POSITIONAL JOIN {{dq_row_id_uniqueness}}
    POSITIONAL JOIN {{dq_required_nulls}}
    POSITIONAL JOIN {{dq_missing_keys}}
    POSITIONAL JOIN {{dq_numeric_sanity}}
    POSITIONAL JOIN {{dq_ship_before_order}}
)
SELECT measure, value,
       CASE WHEN measure IN ('stg_rows', 'fact_rows') THEN same_size ELSE coalesce(value, 0) = 0 END AS passed
FROM measures UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (same_size))))
