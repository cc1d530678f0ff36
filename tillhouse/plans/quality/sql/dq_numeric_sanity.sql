SELECT sum(((sales < 0) IS TRUE)::INTEGER)::BIGINT AS negative_sales_rows,
       sum(((quantity < 0) IS TRUE)::INTEGER)::BIGINT AS negative_quantity_rows,
       sum(((discount BETWEEN 0 AND 1) IS FALSE)::INTEGER)::BIGINT AS invalid_discount_rows
FROM fact_sales
