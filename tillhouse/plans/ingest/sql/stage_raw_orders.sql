SELECT * EXCLUDE (line_no, source_file, raw_row_id, fractional, overflowing, reason)
         REPLACE (sales::DECIMAL(12, 2) AS sales, quantity::INTEGER AS quantity,
                  discount::DECIMAL(6, 4) AS discount, profit::DECIMAL(12, 2) AS profit),
       source_file
FROM {{judged_records}}
WHERE reason IS NULL
