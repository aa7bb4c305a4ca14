WITH unfit AS (
    SELECT payment_id FROM card_payments WHERE regexp_matches(concat(*COLUMNS(*)), '[\r\n]')
),
records AS (
    SELECT CASE WHEN payment_id IN (FROM unfit) THEN 'set_aside' ELSE verdict END AS verdict, fecha, importe
    FROM judged_records
    WHERE origin = 'archive'
)
SELECT verdict, CASE WHEN verdict = 'valid' THEN fecha::DATE END AS pay_day, count(*) AS n,
    (sum(importe) FILTER (verdict = 'valid'))::DOUBLE AS total
FROM records
GROUP BY ALL
