-- The landed lines, each with its JSON value if it is one complete object.
SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END::JSON AS call
FROM landed_lines
