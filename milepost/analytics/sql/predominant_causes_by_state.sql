WITH causes AS (
    SELECT ano, uf, causa_acidente, count(*) AS accidents
    FROM ({{accident_detail_export}})
    WHERE causa_acidente IS NOT NULL
    GROUP BY ALL
)
SELECT ano, uf, (row_number() OVER ranked)::INTEGER AS cause_rank, causa_acidente, accidents,
       accidents / sum(accidents) OVER state_year AS share,
       sum(accidents) OVER ranked / sum(accidents) OVER state_year AS cumulative_share
FROM causes
WINDOW state_year AS (PARTITION BY ano, uf), ranked AS (PARTITION BY ano, uf ORDER BY accidents DESC, causa_acidente)
QUALIFY 5 * (sum(accidents) OVER ranked - accidents) < 4 * sum(accidents) OVER state_year
