WITH latest AS (
    SELECT customer_id, customer_name, segment
    FROM stg_orders
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, row_id DESC) = 1
)
SELECT customer_key, customer_id,
       coalesce(latest.customer_name, held.customer_name) AS customer_name,
       coalesce(latest.segment, held.segment) AS segment,
       CASE WHEN latest.customer_name IS NOT NULL AND latest.customer_name IS DISTINCT FROM held.customer_name
              OR latest.segment IS NOT NULL AND latest.segment IS DISTINCT FROM held.segment
            THEN 'updated' ELSE 'unchanged' END AS action
FROM dim_customer held LEFT JOIN latest USING (customer_id)
UNION ALL
SELECT (SELECT greatest(max(customer_key), 0) FROM dim_customer) + row_number() OVER (ORDER BY customer_id),
       *, 'inserted'
FROM latest ANTI JOIN dim_customer USING (customer_id)
