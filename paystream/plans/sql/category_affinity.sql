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
), bought AS (
    SELECT DISTINCT string_split(value, ' ')[1] AS "user", category FROM checked WHERE reason IS NULL AND string_split(value, ' ')[1] <> ''
), buyers AS (
    SELECT category, count(*) AS buyers FROM bought GROUP BY category
), pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS buyers_both
    FROM bought a JOIN bought b ON a."user" = b."user" AND a.category < b.category
    GROUP BY a.category, b.category
)
SELECT p.category_a, p.category_b, CAST(a.buyers AS BIGINT) AS buyers_a, CAST(b.buyers AS BIGINT) AS buyers_b,
    CAST(p.buyers_both AS BIGINT) AS buyers_both,
    CAST(p.buyers_both AS DOUBLE) * (SELECT count(DISTINCT "user") FROM bought) / (CAST(a.buyers AS DOUBLE) * b.buyers) AS lift
FROM pairs p JOIN buyers a ON a.category = p.category_a JOIN buyers b ON b.category = p.category_b
