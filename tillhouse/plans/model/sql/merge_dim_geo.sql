WITH looked_up AS (
    SELECT *,
           (SELECT min(geo_key) FROM dim_geo held
            WHERE [held.country, held.state, held.city, nullif(held.postal_code, ''), held.region]
                  IS NOT DISTINCT FROM [p.country, p.state, p.city, p.postal_code, p.region]) AS held_key
    FROM {{staged_places}} p
)
SELECT coalesce(held_key, (SELECT greatest(max(geo_key), 0) FROM dim_geo) + row_number() OVER by_place) AS geo_key,
       * EXCLUDE (held_key), held_key IS NULL AS inserted
FROM looked_up
WINDOW by_place AS (
    PARTITION BY held_key
    ORDER BY country NULLS FIRST, state NULLS FIRST, city NULLS FIRST, postal_code NULLS FIRST, region NULLS FIRST
)
