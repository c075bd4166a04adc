WITH rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp"
    FROM order_log
), tok AS (
    SELECT *, string_split(rtrim(value, ' '), ' ') AS t FROM rec
), checked AS (
    SELECT topic, "partition", "offset", value, "timestamp", t[2] AS ip, t[3] AS category,
        CASE WHEN len(t) >= 5 AND regexp_full_match(t[5], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t[5] AS DECIMAL(18,2)) END AS amount,
        CASE WHEN len(t) < 5 THEN 'too_few_tokens'
             WHEN NOT coalesce(regexp_full_match(t[5], '-?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_amount'
        END AS reason
    FROM tok
), accepted AS (
    SELECT topic, "partition", "offset", ip, category, amount, "timestamp" FROM checked WHERE reason IS NULL
), numbered AS (
    SELECT *,
        CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              AND list_max(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255
             THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
                + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT)
        END AS ip_num
    FROM accepted
)
SELECT category, date_trunc('hour', CAST("timestamp" AS TIMESTAMP)) AS hour,
    CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, CAST(count(*) AS BIGINT) AS orders
FROM accepted GROUP BY category, 2
