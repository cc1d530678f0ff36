SELECT line_no, source_file, raw_row_id, reason
FROM {{judged_records}}
WHERE reason IS NOT NULL
