-- Edit distance is judged on code points: after their common start, two close spellings
-- are equal once one of them, or both, drops a character.
WITH spellings AS (
    SELECT ciudad, lower(ciudad) AS low, count(*) AS n FROM archive WHERE ciudad IS NOT NULL GROUP BY ciudad
),
pairs AS (
    SELECT a.ciudad, a.n, a.low, b.ciudad AS suggested, b.n AS n_suggested, b.low AS other,
        len(list_filter(range(1, length(a.low) + 1), lambda i: a.low[:i] = b.low[:i])) AS common
    FROM spellings a JOIN spellings b
        ON abs(length(a.low) - length(b.low)) <= 1 AND levenshtein(a.low, b.low) <= 4
)
SELECT ciudad, n, suggested, n_suggested
FROM pairs
WHERE low[common + 2:] IN (other[common + 1:], other[common + 2:]) OR low[common + 1:] = other[common + 2:]
QUALIFY row_number() OVER (PARTITION BY ciudad ORDER BY n_suggested DESC, suggested) = 1
