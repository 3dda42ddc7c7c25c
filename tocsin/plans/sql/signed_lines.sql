-- uses: timed_lines
-- DuckDB's word boundaries are ASCII only, so numbers are found by cutting the text into words and what lies between.
WITH addresses_masked AS (
    SELECT *, regexp_replace(regexp_replace(message, '\p{Nd}{1,3}(?:\.\p{Nd}{1,3}){3}(:\p{Nd}+)?', '<IP>', 'g'),
                             '0x[0-9a-fA-F]+', '<HEX>', 'g') AS masked
    FROM timed_lines
), numbers_masked AS (
    SELECT * REPLACE (
        array_to_string([if(regexp_full_match(piece, '\p{Nd}+'), '<NUM>', piece)
                         FOR piece IN regexp_extract_all(masked, '[\pL\pM\p{Nd}_]+|[^\pL\pM\p{Nd}_]+')], '') AS masked)
    FROM addresses_masked
)
SELECT *,
       regexp_extract_all(regexp_replace(coalesce(masked, ''), '["''`].*?["''`]', '<STR>', 'g'), '[^\pZ\t-\r\x{85}]+')
           AS tokens,
       array_to_string(tokens, ' ') AS signature
FROM numbers_masked
