SELECT line_id, file_name, verdict AS reason, csv_text AS line_text
FROM judged_records
WHERE origin = 'export' AND verdict <> 'valid'
