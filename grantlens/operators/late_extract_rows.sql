-- Lines per funding year and how many arrived after June of the following year.
WITH lines AS (
    SELECT regexp_replace(year, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS y,
           received_at
    FROM grant_rows
)
SELECT y AS year, count(*) AS lines,
       count(*) FILTER (WHERE received_at >= make_timestamp(CAST(y AS INTEGER) + 1, 7, 1, 0, 0, 0)) AS late_lines,
       max(received_at) AS last_received_at
FROM lines WHERE regexp_full_match(y, '[0-9]{4}') GROUP BY y
