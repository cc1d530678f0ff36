SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id,
       max(customer_name) AS customer_name, max(segment) AS segment,
       count(DISTINCT [customer_name, segment]) AS variants
FROM stg_orders
GROUP BY customer_id
HAVING customer_id IS NOT NULL
