-- uses: registry_and_filing_lines
WITH days AS (
    SELECT texts[1] AS n_number, dates[16] AS valid_from, texts[7] AS name, texts[8] AS street,
           texts[12] AS zip_code
    FROM registry_and_filing_lines
    WHERE part IN ('master', 'filing') AND outcome = 'loaded'
      AND n_number IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY n_number, valid_from ORDER BY part, filename DESC, line_number DESC)
), starts AS (
    SELECT * FROM days
    WINDOW w AS (PARTITION BY n_number ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1
         OR name IS DISTINCT FROM lag(name) OVER w
         OR street IS DISTINCT FROM lag(street) OVER w
         OR zip_code IS DISTINCT FROM lag(zip_code) OVER w
)
SELECT n_number, valid_from,
       lead(valid_from) OVER (PARTITION BY n_number ORDER BY valid_from) AS valid_to,
       name, street, zip_code
FROM starts
