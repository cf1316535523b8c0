WITH RECURSIVE timed AS ({{_timed_accidents}}),
links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target
    FROM timed AS a JOIN timed AS b
      ON a.uf = b.uf AND a.br = b.br AND a.tipo_acidente = b.tipo_acidente AND a.id <> b.id
     AND a.moment BETWEEN b.moment - 600 AND b.moment + 600 AND abs(a.km - b.km) <= 1
), reached(id, member) AS (
    SELECT source, source FROM links
    UNION
    SELECT id, target FROM reached JOIN links ON source = member
)
SELECT id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY id
