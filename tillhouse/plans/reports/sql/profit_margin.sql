-- total_profit / total_sales to four places, halves away from zero, in whole cents to avoid floating point.
(sign(total_profit) * sign(total_sales)
 * ((abs(total_profit * 100)::HUGEINT * 20000 + abs(total_sales * 100)::HUGEINT)
    // nullif(abs(total_sales * 200)::HUGEINT, 0))::DECIMAL(30, 0) * 0.0001)::DECIMAL(18, 4)
