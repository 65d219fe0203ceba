-- Cost and quantity texts that are not plain decimal numbers, with their lenient value.
SELECT * FROM ({{lenient_real}})
WHERE raw_text IS NOT NULL AND NOT regexp_full_match(raw_text, '[+-]?[0-9]+(\.[0-9]+)?')
