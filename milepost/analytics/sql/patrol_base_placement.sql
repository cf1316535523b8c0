-- Positions are whole metres. (2n + sign(n) * d) // (2d) is n / d with halves away from zero.
WITH RECURSIVE roads AS (
    SELECT uf, br, list((km * 1000)::BIGINT) AS metres FROM ({{_road_accidents}}) GROUP BY uf, br
), steps(step, uf, br, metres, bases) AS (
    SELECT 0, uf, br, metres,
           [(2 * sixfold + sign(sixfold) * 6) // 12
            FOR sixfold IN [(6 - sixths) * list_min(metres) + sixths * list_max(metres) FOR sixths IN [1, 3, 5]]]
    FROM roads
    UNION ALL
    SELECT step + 1, uf, br, metres,
           list_transform(
               [[metre FOR metre IN metres IF {{_nearest_base}} = base_no] FOR base_no IN [1, 2, 3]],
               lambda served, base_no: coalesce(
                   (2 * list_sum(served) + sign(list_sum(served)) * len(served)) // nullif(2 * len(served), 0),
                   bases[base_no])::BIGINT)
    FROM steps
    WHERE step < 10
), assigned AS (
    SELECT uf, br, metre, {{_nearest_base}} AS base_no
    FROM (SELECT uf, br, bases, unnest(metres) AS metre FROM steps WHERE step = 10)
)
SELECT uf, br, base_no, (base * 0.001)::DECIMAL(10, 3) AS base_km, count(metre) AS accidents,
       (coalesce(sum(abs(metre - base)), 0)::BIGINT * 0.001)::DECIMAL(24, 3) AS total_distance_km
FROM (SELECT uf, br, unnest([1, 2, 3]) AS base_no, unnest(bases) AS base FROM steps WHERE step = 10)
LEFT JOIN assigned USING (uf, br, base_no)
GROUP BY uf, br, base_no, base
