WITH routes AS (
    SELECT ship_mode, region, count(*) FILTER (delay >= 0) AS shipped_lines,
           count(*) - count(delay) AS undated_lines, count(*) FILTER (delay < 0) AS early_lines,
           list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM (SELECT *, (ship_date - order_date)::INTEGER AS delay FROM fact_sales)
    JOIN dim_ship_mode USING (ship_mode_key)
    JOIN dim_geo USING (geo_key)
    GROUP BY ship_mode, region
)
SELECT * EXCLUDE (delays), list_avg(delays) AS mean_days, delays[(shipped_lines + 1) // 2] AS median_days,
       delays[(9 * shipped_lines + 9) // 10] AS p90_days, list_max(delays) AS max_days
FROM routes
