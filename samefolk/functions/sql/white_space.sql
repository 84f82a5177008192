-- The characters with the Unicode White_Space property, as one text.
SELECT string_agg(chr(code::INT), '')
FROM range(9, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INT), '[\t-\r\x85\pZ]')
