WITH daily AS (
    SELECT tarjeta, pay_day, (sum(importe) * 0.02)::DOUBLE AS earned FROM archive GROUP BY ALL
),
calendar AS (
    SELECT tarjeta, unnest(generate_series(DATE '2008-10-01', DATE '2009-01-31', INTERVAL 1 DAY))::DATE AS pay_day
    FROM daily
    WHERE tarjeta IS NOT NULL AND pay_day BETWEEN DATE '2008-10-01' AND DATE '2009-01-20'
    GROUP BY tarjeta
),
series AS (
    SELECT tarjeta, pay_day, dayofweek(pay_day) AS weekday, pay_day - DATE '2008-10-01' AS t,
        coalesce(earned, 0) AS actual, pay_day <= DATE '2009-01-20' AS is_training
    FROM calendar LEFT JOIN daily USING (tarjeta, pay_day)
),
fits AS (
    SELECT tarjeta, weekday, avg(t) AS mean_t, avg(actual) AS level,
        sum(regr_sxy(actual, t)) OVER (PARTITION BY tarjeta)
            / sum(regr_sxx(actual, t)) OVER (PARTITION BY tarjeta) AS slope
    FROM series WHERE is_training GROUP BY tarjeta, weekday
)
SELECT tarjeta, pay_day, level + slope * (t - mean_t) AS forecast, actual
FROM series JOIN fits USING (tarjeta, weekday)
WHERE NOT is_training
