WITH parsed AS (
    SELECT *, CASE WHEN json_valid(reply_json) THEN reply_json END AS reply FROM geocode_replies
),
named AS (
    SELECT *, CASE WHEN (reply ->> '$.status') = 'OK' THEN list_filter(
        json_extract(reply, '$.results[*].components[*]'),
        lambda c: (c ->> '$.name') IS NOT NULL AND list_contains(c ->> '$.types[*]', 'country')
    )[1] ->> '$.name' END AS country
    FROM parsed
),
answers AS (
    SELECT latitud, longitud, first(country ORDER BY fetched_at DESC, country) FILTER (country IS NOT NULL) AS pais
    FROM named GROUP BY ALL
)
SELECT payment_id, pais,
    CASE WHEN p.latitud IS NULL THEN 'no_position' WHEN a.latitud IS NULL THEN 'not_asked'
        WHEN pais IS NULL THEN 'unanswered' ELSE 'found' END AS outcome
FROM archive p LEFT JOIN answers a ON a.latitud = p.latitud AND a.longitud = p.longitud
