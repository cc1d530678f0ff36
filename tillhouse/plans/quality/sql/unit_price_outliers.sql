WITH priced AS (
    SELECT sales_key, product_key, sales::DOUBLE / (quantity * (1 - discount))::DOUBLE AS unit_price
    FROM fact_sales
    WHERE sales > 0 AND quantity > 0 AND discount >= 0 AND discount < 1
), medians AS (
    SELECT product_key, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY product_key
    HAVING count(*) >= 5
)
SELECT sales_key, product_key, unit_price, median_price
FROM priced JOIN medians USING (product_key)
WHERE unit_price > median_price * 3 OR unit_price < median_price / 3
