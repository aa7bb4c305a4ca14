SELECT payment_id, array_to_string(list_transform(
    [strftime(p.fecha, '%m/%d/%y %H:%M'), r.c1, p.importe::VARCHAR, r.tarjeta, r.nombre, r.ciudad,
        r.cuentacorriente, r.c7, r.latitud, r.longitud, r.descripcion],
    lambda text: CASE WHEN regexp_matches(text, '[,"\r\n]') THEN '"' || replace(text, '"', '""') || '"'
        ELSE coalesce(text, '') END), ',') AS msg_value
FROM archive p JOIN card_payments r USING (payment_id)
