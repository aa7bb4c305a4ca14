WITH latest AS (
    SELECT * FROM exports
    WHERE cuentacorriente IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cuentacorriente ORDER BY fecha DESC, line_id DESC) = 1
)
SELECT cuentacorriente, holder_id, coalesce(p.nombre, h.nombre) AS nombre,
    coalesce(p.tarjeta, h.tarjeta) AS tarjeta, coalesce(p.ciudad, h.ciudad) AS ciudad,
    CASE WHEN holder_id IS NULL THEN 0 ELSE balance END AS balance,
    CASE WHEN holder_id IS NULL THEN 'inserted'
        WHEN coalesce(p.nombre, h.nombre) IS DISTINCT FROM h.nombre
            OR coalesce(p.tarjeta, h.tarjeta) IS DISTINCT FROM h.tarjeta
            OR coalesce(p.ciudad, h.ciudad) IS DISTINCT FROM h.ciudad THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM holders h FULL JOIN latest p USING (cuentacorriente)
