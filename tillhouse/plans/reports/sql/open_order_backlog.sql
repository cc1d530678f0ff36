WITH lines AS (
    SELECT region, order_id, order_date, ship_date, sales FROM fact_sales LEFT JOIN dim_geo USING (geo_key)
    WHERE order_date IS NOT NULL AND (ship_date IS NULL OR ship_date >= order_date)
), days AS (
    SELECT region, order_date AS day FROM lines UNION SELECT region, ship_date FROM lines WHERE ship_date IS NOT NULL
), current AS (
    SELECT days.*, lines.* EXCLUDE (region), ship_date IS DISTINCT FROM day AS is_open
    FROM days JOIN lines ON days.region IS NOT DISTINCT FROM lines.region
        AND day BETWEEN order_date AND coalesce(ship_date, 'infinity')
)
SELECT region, day, count(*) FILTER (order_date = day) AS ordered_lines,
       count(*) FILTER (ship_date = day) AS shipped_lines, count(*) FILTER (is_open) AS open_lines,
       count(DISTINCT order_id) FILTER (is_open) AS open_orders,
       coalesce(sum(sales) FILTER (is_open), 0)::DECIMAL(22, 2) AS open_sales
FROM current GROUP BY region, day
