WITH cells AS (
    SELECT payment_id, field_name, raw, nullif(trim(raw, ' '), '') AS text
    FROM card_payments UNPIVOT INCLUDE NULLS (raw FOR field_name IN (
        fecha, c1, importe, tarjeta, nombre, ciudad, cuentacorriente, c7, latitud, longitud, descripcion))
)
SELECT field_name,
    count(*) FILTER (text IS NULL) AS n_missing,
    count(*) FILTER (raw <> text) AS n_padded,
    count(text) FILTER (CASE field_name
        WHEN 'fecha' THEN fecha IS NULL WHEN 'importe' THEN importe IS NULL
        WHEN 'latitud' THEN latitud IS NULL WHEN 'longitud' THEN longitud IS NULL END) AS n_unreadable,
    count(DISTINCT text) AS n_distinct,
    coalesce(max(length(raw)) FILTER (text IS NOT NULL), 0) AS max_length
FROM cells JOIN read_records USING (payment_id)
GROUP BY field_name
