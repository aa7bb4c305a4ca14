WITH RECURSIVE sightings AS (
    SELECT DISTINCT cuentacorriente, lower(nombre) AS name, latitud, longitud
    FROM archive
    WHERE cuentacorriente IS NOT NULL AND (latitud <> 0 OR longitud <> 0)
),
links AS MATERIALIZED (
    SELECT DISTINCT a.cuentacorriente AS one, b.cuentacorriente AS other
    FROM sightings a JOIN sightings b USING (name, latitud, longitud)
),
reached (cuentacorriente, member) AS (
    SELECT cuentacorriente, cuentacorriente FROM archive WHERE cuentacorriente IS NOT NULL
    UNION SELECT cuentacorriente, other FROM reached JOIN links ON one = member
)
SELECT cuentacorriente, min(member) AS group_account, count(*) AS group_size
FROM reached
GROUP BY cuentacorriente
