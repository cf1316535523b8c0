SELECT * FROM (
    SELECT id, 'injured_sum' AS rule_name, feridos::BIGINT - feridos_graves - feridos_leves AS difference FROM acidentes
    UNION ALL
    SELECT id, 'people_sum', pessoas::BIGINT - mortos - feridos_graves - feridos_leves - ilesos - ignorados FROM acidentes
) WHERE difference <> 0
UNION ALL
SELECT id, 'negative_count', NULL FROM acidentes
WHERE least(pessoas, mortos, feridos_graves, feridos_leves, ilesos, ignorados, feridos, veiculos) < 0
UNION ALL
SELECT id, 'no_state', NULL FROM acidentes WHERE uf IS NULL
UNION ALL
SELECT id, 'bad_coordinates', NULL FROM acidentes
WHERE coalesce(latitude, longitude) IS NOT NULL AND NOT {{_has_coordinates}}
