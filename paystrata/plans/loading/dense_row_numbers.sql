SELECT line_id, file_name, row_number() OVER (ORDER BY line_id) AS row_id,
    row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS file_row
FROM marked_lines
WHERE NOT is_header
