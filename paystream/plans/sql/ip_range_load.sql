WITH x AS (SELECT 1), range_fields AS (
    SELECT line_no, line, string_split(line, '|') AS f FROM ip_range_lines
), range_parsed AS (
    SELECT line_no, line,
        len(f) >= 7 AND coalesce(regexp_full_match(f[3], '[0-9]+'), false) AND coalesce(regexp_full_match(f[4], '[0-9]+'), false)
            AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AS well_formed,
        TRY_CAST(f[3] AS BIGINT) AS ip_start, TRY_CAST(f[4] AS BIGINT) AS ip_end, f[7] AS province
    FROM range_fields
), ranges AS (
    SELECT line_no, ip_start, ip_end, province FROM range_parsed WHERE well_formed AND ip_start <= ip_end
)
SELECT line_no, ip_start, ip_end, province FROM ranges
