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
), starts AS (
    SELECT topic, "partition", start_offset FROM resume WHERE group_id = 'grp_recharge'
), recharge_read AS (
    SELECT l.* FROM recharge_log l JOIN starts s ON s.topic = l.topic AND s."partition" = l."partition" WHERE l."offset" >= s.start_offset
), rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp"
    FROM recharge_read
), obj AS (
    SELECT *, CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE false END AS is_object
    FROM rec
), fields AS (
    SELECT topic, "partition", "offset", value, "timestamp", is_object,
        CASE WHEN is_object THEN json_extract_string(value, '$.serviceName') END AS service,
        CASE WHEN is_object THEN json_extract_string(value, '$.bussinessRst') END AS result_code,
        CASE WHEN is_object THEN json_extract_string(value, '$.chargefee') END AS fee_text,
        CASE WHEN is_object THEN json_type(value::JSON, '$.chargefee') IN ('DOUBLE', 'BIGINT', 'UBIGINT') END AS fee_is_number,
        CASE WHEN is_object THEN json_extract_string(value, '$.provinceCode') END AS province_code,
        CASE WHEN is_object THEN json_extract_string(value, '$.requestId') END AS request_id,
        CASE WHEN is_object THEN json_extract_string(value, '$.receiveNotifyTime') END AS notify_time
    FROM obj
), typed AS (
    SELECT *,
        CASE WHEN fee_is_number OR regexp_full_match(fee_text, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(fee_text AS DECIMAL(18,2)) END AS fee,
        try_strptime(substr(request_id, 1, 12), '%Y%m%d%H%M') AS minute,
        coalesce(service = 'reChargeNotifyReq', false) AS is_order
    FROM fields
), checked AS (
    SELECT *,
        CASE WHEN NOT is_object THEN 'bad_json'
             WHEN service IS NULL THEN 'no_service'
             WHEN minute IS NULL THEN 'bad_request_id'
             WHEN is_order AND result_code IS NULL THEN 'no_result'
             WHEN is_order AND province_code IS NULL THEN 'no_province'
             WHEN is_order AND result_code = '0000' AND fee IS NULL THEN 'bad_fee'
        END AS reason
    FROM typed
), facts AS (
    SELECT topic, "partition", "offset", service, result_code, fee, request_id, notify_time, "timestamp",
        minute, date_trunc('hour', minute) AS hour, CAST(minute AS DATE) AS day,
        is_order,
        is_order AND result_code = '0000' AS is_success,
        is_order AND result_code <> '0000' AS is_failed,
        CAST(CASE WHEN is_order AND result_code = '0000' THEN fee ELSE 0 END AS DECIMAL(18,2)) AS paid,
        CASE WHEN is_order THEN province_code END AS province_code
    FROM checked
    WHERE reason IS NULL
), present AS (
    SELECT * FROM facts WHERE is_order AND province_code <> ''
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM rec) AS records,
    CAST(count(*) FILTER (WHERE is_order) AS BIGINT) AS orders,
    CAST(count(*) FILTER (WHERE is_success) AS BIGINT) AS successes,
    CAST(coalesce(sum(paid), 0) AS DECIMAL(38,2)) AS amount
FROM facts
