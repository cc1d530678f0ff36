SELECT row_number() OVER by_place AS geo_key, *
FROM {{staged_places}}
WINDOW by_place AS (
    ORDER BY country NULLS FIRST, state NULLS FIRST, city NULLS FIRST, postal_code NULLS FIRST, region NULLS FIRST
)
