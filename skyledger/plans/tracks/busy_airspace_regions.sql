-- uses: track_points
WITH RECURSIVE busy AS (
    SELECT [floor(lat * 64)::BIGINT, floor(lon * 64)::BIGINT] AS cell,
           count(DISTINCT aircraft_hex) AS aircraft_count
    FROM track_points WHERE lat IS NOT NULL GROUP BY ALL HAVING aircraft_count >= 3
), touching AS (
    SELECT a.cell, b.cell AS neighbour
    FROM busy a JOIN busy b ON b.cell[1] BETWEEN a.cell[1] - 1 AND a.cell[1] + 1
                           AND b.cell[2] BETWEEN a.cell[2] - 1 AND a.cell[2] + 1
), reached (cell, origin) AS (
    SELECT cell, cell FROM touching GROUP BY ALL HAVING min(neighbour) = cell
    UNION
    SELECT neighbour, origin FROM reached JOIN touching USING (cell) WHERE origin < neighbour
)
SELECT cell[1] AS lat_cell, cell[2] AS lon_cell, aircraft_count,
       region[1] AS region_lat_cell, region[2] AS region_lon_cell,
       count(*) OVER (PARTITION BY region) AS region_cells
FROM busy JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY cell) USING (cell)
