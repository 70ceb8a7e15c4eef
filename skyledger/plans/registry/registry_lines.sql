-- The lines of the registry's own three tables.
-- uses: registry_and_filing_lines
SELECT * FROM registry_and_filing_lines WHERE part != 'filing'
