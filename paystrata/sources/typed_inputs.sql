-- The cleaned inputs on which the SQL statement of every job builds.
WITH
-- Export lines, with each file's first line and its repeats marked as headers.
marked_lines AS (
    SELECT *, line_text = first_value(line_text) OVER (PARTITION BY file_name ORDER BY line_id) AS is_header
    FROM payment_lines
),
csv_texts AS NOT MATERIALIZED (
    SELECT 'export' AS origin, line_id, file_name, line_text AS csv_text FROM marked_lines WHERE NOT is_header
    UNION ALL BY NAME
    SELECT 'topic' AS origin, msg_partition, msg_offset, received_at, msg_value AS csv_text FROM payment_messages
),
csv_parts AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(csv_text, '([^",\r\n]*|"([^"\r\n]|"")*")(,([^",\r\n]*|"([^"\r\n]|"")*")){10}')
            THEN list_transform(
                regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda part: CASE WHEN starts_with(part, '"') THEN replace(part[2:-2], '""', '"') ELSE part END)
        END AS parts
    FROM csv_texts
),
raw_records AS NOT MATERIALIZED (
    SELECT 'archive' AS origin, true AS well_formed, * FROM card_payments
    UNION ALL BY NAME
    SELECT * EXCLUDE (parts), parts IS NOT NULL AS well_formed,
        parts[1] AS fecha, parts[2] AS c1, parts[3] AS importe, parts[4] AS tarjeta, parts[5] AS nombre,
        parts[6] AS ciudad, parts[7] AS cuentacorriente, parts[8] AS c7, parts[9] AS latitud,
        parts[10] AS longitud, parts[11] AS descripcion
    FROM csv_parts
),
-- Each of the four checked fields becomes its value, or null if it is not readable.
read_records AS NOT MATERIALIZED (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(trim(fecha, ' '), '\d\d?/\d\d?/\d\d \d\d?:\d\d')
            THEN try_strptime(regexp_replace(trim(fecha, ' '), '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
        END AS fecha,
        CASE WHEN regexp_full_match(trim(importe, ' '), '-?\d{1,9}(\.\d\d?)?')
            THEN try_cast(importe AS DECIMAL(11, 2))
        END AS importe,
        CASE WHEN regexp_full_match(trim(latitud, ' '), '-?\d+(\.\d+)?') AND abs(try_cast(latitud AS DECIMAL(38, 30))) <= 90
            THEN try_cast(latitud AS DOUBLE)
        END AS latitud,
        CASE WHEN regexp_full_match(trim(longitud, ' '), '-?\d+(\.\d+)?') AND abs(try_cast(longitud AS DECIMAL(38, 30))) <= 180
            THEN try_cast(longitud AS DOUBLE)
        END AS longitud),
        nullif(trim(latitud, ' '), '') AS latitud_text,
        nullif(trim(longitud, ' '), '') AS longitud_text
    FROM raw_records
),
judged_records AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN NOT well_formed THEN 'malformed' WHEN fecha IS NULL THEN 'bad_fecha'
            WHEN importe IS NULL THEN 'bad_importe' ELSE 'valid' END AS verdict
    FROM read_records
),
written_payments AS NOT MATERIALIZED (
    SELECT * REPLACE (
        nullif(c1, '') AS c1, nullif(tarjeta, '') AS tarjeta, nullif(nombre, '') AS nombre,
        nullif(ciudad, '') AS ciudad, nullif(cuentacorriente, '') AS cuentacorriente,
        nullif(c7, '') AS c7, nullif(descripcion, '') AS descripcion,
        CASE WHEN longitud IS NOT NULL THEN latitud END AS latitud,
        CASE WHEN latitud IS NOT NULL THEN longitud END AS longitud),
        CASE WHEN descripcion IN ('Cinema', 'Restaurant', 'Sports') THEN 'Ocio' ELSE 'N/A' END AS categoria,
        fecha::DATE AS pay_day,
        time_bucket(INTERVAL 5 SECOND, received_at) AS batch_start
    FROM judged_records
    WHERE verdict = 'valid'
),
trimmed_payments AS NOT MATERIALIZED (
    SELECT * REPLACE (
        nullif(trim(c1, ' '), '') AS c1, nullif(trim(tarjeta, ' '), '') AS tarjeta,
        nullif(trim(nombre, ' '), '') AS nombre, nullif(trim(ciudad, ' '), '') AS ciudad,
        nullif(trim(cuentacorriente, ' '), '') AS cuentacorriente, nullif(trim(c7, ' '), '') AS c7,
        nullif(trim(descripcion, ' '), '') AS descripcion,
        CASE WHEN trim(descripcion, ' ') IN ('Cinema', 'Restaurant', 'Sports') THEN 'Ocio' ELSE 'N/A' END AS categoria)
    FROM written_payments
),
-- The valid payments of each input, with text as written or trimmed.
archive_as_written AS (SELECT * FROM written_payments WHERE origin = 'archive'),
topic_as_written AS (SELECT * FROM written_payments WHERE origin = 'topic'),
exports_as_written AS (SELECT * FROM written_payments WHERE origin = 'export'),
archive AS (SELECT * FROM trimmed_payments WHERE origin = 'archive'),
topic AS (SELECT * FROM trimmed_payments WHERE origin = 'topic'),
exports AS (SELECT * FROM trimmed_payments WHERE origin = 'export'),
register AS (
    SELECT holder_id, balance, trim(cuentacorriente, ' ') AS cuentacorriente,
        nullif(trim(nombre, ' '), '') AS nombre, nullif(trim(tarjeta, ' '), '') AS tarjeta,
        nullif(trim(ciudad, ' '), '') AS ciudad
    FROM account_holders
    WHERE trim(cuentacorriente, ' ') <> ''
),
holders AS (
    SELECT * FROM register QUALIFY holder_id = max(holder_id) OVER (PARTITION BY cuentacorriente)
),
boxes AS (
    SELECT *, (lat_max - lat_min) * (lon_max - lon_min) AS area
    FROM country_boxes
    WHERE isfinite(lat_min) AND isfinite(lat_max) AND isfinite(lon_min) AND isfinite(lon_max)
)
