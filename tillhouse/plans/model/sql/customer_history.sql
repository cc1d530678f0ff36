WITH days AS (
    SELECT customer_id, order_date, customer_name, segment
    FROM stg_orders
    WHERE customer_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id, order_date)
), changes AS (
    SELECT * FROM days
    QUALIFY [customer_name, segment]
            IS DISTINCT FROM lag([customer_name, segment]) OVER (PARTITION BY customer_id ORDER BY order_date)
), versions AS (
    SELECT customer_id, (row_number() OVER by_date)::INTEGER AS version, customer_name, segment,
           order_date AS valid_from, lead(order_date) OVER by_date AS valid_to
    FROM changes
    WINDOW by_date AS (PARTITION BY customer_id ORDER BY order_date)
)
SELECT *,
       (SELECT count(*) FROM stg_orders line
        WHERE line.customer_id = v.customer_id AND line.order_date >= v.valid_from
          AND line.order_date < coalesce(v.valid_to, DATE 'infinity')) AS line_items
FROM versions v
