WITH gaps AS (
    UNPIVOT (
        SELECT date_trunc('month', processed_at AT TIME ZONE 'UTC')::DATE AS month_start,
               COLUMNS(* EXCLUDE (id, processed_at, data_inversa, pessoas, mortos, feridos_graves, feridos_leves,
                                  ilesos, ignorados, feridos, veiculos)) IS NULL
        FROM acidentes
    ) ON COLUMNS(* EXCLUDE (month_start)) INTO NAME field_name VALUE is_missing
), months AS (
    SELECT month_start, field_name, count(*) AS records, count(*) FILTER (is_missing) AS missing FROM gaps GROUP BY ALL
), compared AS (
    SELECT this.*, sum(earlier.records) AS records_before, sum(earlier.missing) AS missing_before
    FROM months AS this
    LEFT JOIN months AS earlier
           ON earlier.field_name = this.field_name
          AND date_diff('month', earlier.month_start, this.month_start) BETWEEN 1 AND 12
    GROUP BY ALL
), scored AS (
    SELECT *, missing_before / records_before AS baseline_share,
           (missing + missing_before) / (records + records_before) AS pooled,
           (missing / records - baseline_share)
               / nullif(sqrt(pooled * (1 - pooled) * (1 / records + 1 / records_before)), 0) AS z_score
    FROM compared
)
SELECT month_start, field_name, records, missing, baseline_share, z_score, coalesce(z_score > 4, false) AS drifted
FROM scored
