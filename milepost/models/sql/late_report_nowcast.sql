WITH delayed AS (
    SELECT uf, date_trunc('month', data_inversa)::DATE AS month_start,
           date_diff('month', data_inversa, (processed_at AT TIME ZONE 'UTC')::DATE) AS delay
    FROM acidentes
), as_of AS (
    SELECT month_start FROM delayed WHERE delay >= 0
    QUALIFY 1000 * (rank() OVER (ORDER BY month_start DESC) - 1) <= count(*) OVER ()
), aged AS (
    SELECT *, date_diff('month', month_start, (SELECT min(month_start) FROM as_of)) AS age FROM delayed
), longest AS (
    SELECT delay FROM aged WHERE delay BETWEEN 0 AND age
    QUALIFY 1000 * (rank() OVER (ORDER BY delay DESC) - 1) <= count(*) OVER ()
), settled AS (
    SELECT delay FROM aged WHERE age > (SELECT min(delay) FROM longest) AND delay <= age
), unsettled AS (
    SELECT uf, month_start, age, count(*) FILTER (delay <= age) AS reported, count(*) AS known_now
    FROM aged WHERE age BETWEEN 0 AND (SELECT coalesce(min(delay), 0) FROM longest) GROUP BY ALL
), scaled AS (
    SELECT *, (SELECT avg((delay <= age)::INTEGER) FROM settled) AS usual_share FROM unsettled
)
SELECT uf, month_start, reported, usual_share, reported / nullif(usual_share, 0) AS estimated, known_now FROM scaled
