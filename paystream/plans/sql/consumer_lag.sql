WITH logs AS (
    SELECT topic, "partition", "offset", value, "timestamp" FROM recharge_log
    UNION ALL SELECT topic, "partition", "offset", value, "timestamp" FROM order_log
    UNION ALL SELECT topic, "partition", "offset", value, "timestamp" FROM payment_log
), extents AS (
    SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset FROM logs GROUP BY ALL
), saved AS (
    SELECT substr(hash_key, 9) AS group_id,
        regexp_extract(field, '^(.*)-([0-9]+)$', 1) AS topic,
        CAST(regexp_extract(field, '^(.*)-([0-9]+)$', 2) AS BIGINT) AS "partition",
        CAST(value AS BIGINT) AS next_offset
    FROM offset_store
    WHERE starts_with(hash_key, 'offsets:') AND regexp_full_match(field, '.*-[0-9]+') AND regexp_full_match(value, '-?[0-9]+')
), resume AS (
    SELECT g.group_id, e.topic, e."partition",
        coalesce(s.next_offset, e.first_offset) AS start_offset,
        CASE WHEN s.next_offset IS NOT NULL THEN 'saved' ELSE 'earliest' END AS origin,
        e.last_offset + 1 AS end_offset
    FROM (SELECT DISTINCT group_id, topic FROM saved) g
    JOIN extents e ON e.topic = g.topic
    LEFT JOIN saved s ON s.group_id = g.group_id AND s.topic = e.topic AND s."partition" = e."partition"
)
SELECT group_id, topic, "partition", start_offset, end_offset, greatest(end_offset - start_offset, 0) AS lag FROM resume
