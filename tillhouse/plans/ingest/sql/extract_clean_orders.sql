SELECT * EXCLUDE (line_no, source_file, raw_row_id, fractional, overflowing, reason)
         REPLACE (CASE WHEN isfinite(try_cast(sales AS DOUBLE)) THEN sales::DOUBLE END AS sales,
                  quantity::BIGINT AS quantity,
                  CASE WHEN isfinite(try_cast(discount AS DOUBLE)) THEN discount::DOUBLE END AS discount,
                  CASE WHEN isfinite(try_cast(profit AS DOUBLE)) THEN profit::DOUBLE END AS profit)
FROM {{judged_records}}
WHERE coalesce(reason, '') NOT IN ('bad_row_id', 'duplicate')
  AND NOT fractional
  AND (quantity IS NULL OR try_cast(quantity AS BIGINT) IS NOT NULL)
