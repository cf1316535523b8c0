WITH months AS (
    SELECT uf, date_trunc('month', data_inversa)::DATE AS month_start,
           list_sort(list((make_timestamp(epoch_us(processed_at))::DATE - data_inversa)::INTEGER)) AS lags
    FROM acidentes
    GROUP BY ALL
)
SELECT uf, month_start, len(lags) AS accidents, len([days FOR days IN lags IF days > 30]) AS late_accidents,
       lags[(len(lags) + 1) // 2] AS median_lag, lags[(95 * len(lags) + 99) // 100] AS p95_lag, lags[-1] AS max_lag
FROM months
