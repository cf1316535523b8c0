WITH cells AS (
    SELECT uf, floor(latitude) + 0.5 AS centre_y, floor(longitude) + 0.5 AS centre_x, count(*) AS accidents
    FROM acidentes WHERE {{_has_coordinates}} GROUP BY ALL
), centres AS (
    SELECT * FROM cells
    QUALIFY row_number() OVER (PARTITION BY uf ORDER BY accidents DESC, centre_y DESC, centre_x DESC) = 1
), far AS (
    SELECT id, uf, latitude, longitude, centre_y, centre_x
    FROM acidentes JOIN centres USING (uf)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0)
      AND (abs(latitude - centre_y) > 15 OR abs(longitude - centre_x) > 15)
), undone AS (
    SELECT *, 'swapped' AS slip, longitude AS y, latitude AS x FROM far
    UNION ALL SELECT *, 'latitude_sign', -latitude, longitude FROM far
    UNION ALL SELECT *, 'longitude_sign', latitude, -longitude FROM far
    UNION ALL SELECT *, 'both_signs', -latitude, -longitude FROM far
), best AS (
    SELECT id, slip, y, x, greatest(abs(y - centre_y), abs(x - centre_x)) AS degrees
    FROM undone WHERE degrees <= 15
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY degrees, slip) = 1
)
SELECT id, uf, latitude, longitude, slip, y AS proposed_latitude, x AS proposed_longitude
FROM far LEFT JOIN best USING (id)
