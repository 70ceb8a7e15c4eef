-- The loaded engine rows, with the whole number that each code spells.
-- uses: registry_lines
SELECT texts[1] AS code, texts[2] AS mfr, texts[3] AS model, numbers[4] AS type,
       numbers[5] AS horsepower, numbers[6] AS thrust,
       if(try_cast(texts[1] AS DECIMAL(38, 18)) = numbers[1], numbers[1], NULL) AS engine_number
FROM registry_lines
WHERE part = 'engine' AND outcome = 'loaded'
