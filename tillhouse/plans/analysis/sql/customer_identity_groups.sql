WITH RECURSIVE labels AS (
    SELECT DISTINCT customer_id, regexp_replace(lower(customer_name), '[\t-\r\x{85}\pZ]', '', 'g') AS name, postal_code
    FROM stg_orders
    WHERE customer_id IS NOT NULL
), reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM labels
    UNION
    SELECT r.customer_id, there.customer_id
    FROM reachable r
    JOIN labels here ON here.customer_id = r.other_id AND here.name <> '' AND here.postal_code <> ''
    JOIN labels there ON there.name = here.name AND there.postal_code = here.postal_code
), profits AS (
    SELECT customer_id AS other_id, sum(profit) AS profit FROM stg_orders GROUP BY customer_id
)
SELECT customer_id, min(other_id) AS buyer_id, count(*) AS accounts, sum(profit)::DECIMAL(22, 2) AS buyer_profit
FROM reachable JOIN profits USING (other_id)
GROUP BY customer_id
