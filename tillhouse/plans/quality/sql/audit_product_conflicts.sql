SELECT product_id, count(DISTINCT [line.category, line.sub_category, line.product_name]) AS variants,
       count(*) AS line_items,
       count(*) FILTER ([line.category, line.sub_category, line.product_name]
                        IS DISTINCT FROM [best.category, best.sub_category, best.product_name]) AS overridden_lines,
       overridden_lines = line_items AS mixed
FROM stg_orders line JOIN {{build_dim_product}} best USING (product_id)
GROUP BY product_id
HAVING variants > 1
