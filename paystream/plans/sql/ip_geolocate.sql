WITH rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp"
    FROM order_log
), tok AS (
    SELECT *, string_split(rtrim(value, ' '), ' ') AS t FROM rec
), checked AS (
    SELECT topic, "partition", "offset", value, t[2] AS ip, t[3] AS category,
        CASE WHEN len(t) >= 5 AND regexp_full_match(t[5], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t[5] AS DECIMAL(18,2)) END AS amount,
        CASE WHEN len(t) < 5 THEN 'too_few_tokens'
             WHEN NOT coalesce(regexp_full_match(t[5], '-?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_amount'
        END AS reason
    FROM tok
), accepted AS (
    SELECT topic, "partition", "offset", ip, category, amount FROM checked WHERE reason IS NULL
), numbered AS (
    SELECT *,
        CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              AND list_max(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255
             THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
                + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT)
        END AS ip_num
    FROM accepted
), range_fields AS (
    SELECT line_no, line, string_split(line, '|') AS f FROM ip_range_lines
), range_parsed AS (
    SELECT line_no, line,
        len(f) >= 7 AND coalesce(regexp_full_match(f[3], '[0-9]+'), false) AND coalesce(regexp_full_match(f[4], '[0-9]+'), false)
            AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AS well_formed,
        TRY_CAST(f[3] AS BIGINT) AS ip_start, TRY_CAST(f[4] AS BIGINT) AS ip_end, f[7] AS province
    FROM range_fields
), ranges AS (
    SELECT line_no, ip_start, ip_end, province FROM range_parsed WHERE well_formed AND ip_start <= ip_end
), located AS (
    SELECT n.*, r.province
    FROM numbered n LEFT JOIN ranges r ON n.ip_num BETWEEN r.ip_start AND r.ip_end
)
SELECT topic, "partition", "offset", ip_num, province FROM located
