WITH RECURSIVE labels AS (
    SELECT DISTINCT product_id, nullif(product_name, '') AS name FROM stg_orders WHERE product_id IS NOT NULL
), reachable (product_id, other_id) AS (
    SELECT product_id, product_id FROM labels
    UNION
    SELECT r.product_id, there.product_id
    FROM reachable r JOIN labels here ON here.product_id = r.other_id JOIN labels there ON there.name = here.name
)
SELECT product_id, min(other_id) AS family_id, count(*) AS family_size FROM reachable GROUP BY product_id
