-- uses: registrations
WITH RECURSIVE holdings AS (
    SELECT * FROM (
        SELECT source_line, mode_s_hex_code,
               unnest([name, other_names_1, other_names_2, other_names_3, other_names_4,
                       other_names_5]) AS owner_name
        FROM registrations)
    WHERE owner_name IS NOT NULL
), links AS (
    SELECT DISTINCT a.owner_name, b.owner_name AS partner
    FROM holdings a JOIN holdings b USING (source_line)
), reached (owner_name, origin) AS (
    SELECT owner_name, owner_name FROM links GROUP BY ALL HAVING min(partner) = owner_name
    UNION
    SELECT partner, origin FROM reached JOIN links USING (owner_name) WHERE origin < partner
), owners AS (
    SELECT owner_name, min(origin) AS group_name FROM reached GROUP BY ALL
)
SELECT owner_name, group_name, group_size, group_aircraft
FROM owners
JOIN (SELECT group_name, count(DISTINCT owner_name) AS group_size,
             count(DISTINCT mode_s_hex_code) AS group_aircraft
      FROM owners JOIN holdings USING (owner_name) GROUP BY ALL) USING (group_name)
