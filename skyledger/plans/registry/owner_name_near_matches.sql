-- DuckDB counts edits in bytes, so each pair's characters are first renamed to single bytes.
-- uses: registrations
WITH names AS (
    SELECT DISTINCT zip_code, name, string_split(upper(name), '') AS letters FROM registrations
), pairs AS (
    SELECT zip_code, a.name AS name_a, b.name AS name_b, a.letters AS x, b.letters AS y,
           list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM names a JOIN names b USING (zip_code)
    WHERE a.name < b.name AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT * FROM (
    SELECT zip_code, name_a, name_b,
           levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
                       array_to_string([chr(list_position(alphabet, c)) FOR c IN y], ''))
               AS edit_distance
    FROM pairs
)
WHERE edit_distance <= 2
