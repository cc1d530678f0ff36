WITH items AS {{ordered_products}}, ones AS (
    SELECT order_id, [product_key] AS members FROM items
), twos AS (
    SELECT order_id, list_append(members, product_key) AS members
    FROM ones JOIN items USING (order_id)
    WHERE product_key > ones.members[-1]
    QUALIFY count(*) OVER (PARTITION BY ones.members, product_key) >= 5
), threes AS (
    SELECT order_id, list_append(members, product_key) AS members
    FROM twos JOIN items USING (order_id)
    WHERE product_key > twos.members[-1]
    QUALIFY count(*) OVER (PARTITION BY twos.members, product_key) >= 5
), fours AS (
    SELECT order_id, list_append(members, product_key) AS members
    FROM threes JOIN items USING (order_id)
    WHERE product_key > threes.members[-1]
    QUALIFY count(*) OVER (PARTITION BY threes.members, product_key) >= 5
)
SELECT members AS product_keys, len(members)::INTEGER AS set_size, count(*) AS order_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
