WITH residuals AS (
    SELECT category, date_trunc('week', service_day)::date AS week_start,
           arr_delay - prediction AS residual
    FROM docs
    WHERE arr_delay IS NOT NULL
), ranges AS (
    SELECT category, r.week_start + 7 AS week_start,
           list(residual ORDER BY residual)[(count(*) * 5 + 99) // 100] AS low_residual,
           list(residual ORDER BY residual)[(count(*) * 95 + 99) // 100] AS high_residual
    FROM residuals r
    GROUP BY category, r.week_start
)
SELECT category, week_start, count(*) AS measured, low_residual, high_residual,
       avg((residual BETWEEN low_residual AND high_residual)::int) AS coverage
FROM residuals LEFT JOIN ranges USING (category, week_start)
GROUP BY ALL
