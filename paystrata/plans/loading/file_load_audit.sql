SELECT l.file_name, count(*) AS n_lines, count(*) FILTER (is_header) AS n_headers,
    count(p.line_id) AS n_valid, count(*) FILTER (NOT is_header AND p.line_id IS NULL) AS n_rejected,
    coalesce(sum(importe), 0)::DOUBLE AS total, min(fecha) AS first_fecha, max(fecha) AS last_fecha
FROM marked_lines l LEFT JOIN exports p ON p.line_id = l.line_id
GROUP BY l.file_name
