SELECT sum((order_id IS NULL)::INTEGER)::BIGINT AS null_order_id,
       sum((order_date IS NULL)::INTEGER)::BIGINT AS null_order_date
FROM fact_sales
