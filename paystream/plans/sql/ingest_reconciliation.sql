WITH x AS (SELECT 1), rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp"
    FROM recharge_log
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
), orec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp"
    FROM order_log
), otok AS (
    SELECT *, string_split(rtrim(value, ' '), ' ') AS t FROM orec
), ochecked AS (
    SELECT topic, "partition", "offset", value, t[2] AS ip, t[3] AS category,
        CASE WHEN len(t) >= 5 AND regexp_full_match(t[5], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t[5] AS DECIMAL(18,2)) END AS amount,
        CASE WHEN len(t) < 5 THEN 'too_few_tokens'
             WHEN NOT coalesce(regexp_full_match(t[5], '-?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_amount'
        END AS reason
    FROM otok
), oaccepted AS (
    SELECT topic, "partition", "offset", ip, category, amount FROM ochecked WHERE reason IS NULL
), onumbered AS (
    SELECT *,
        CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              AND list_max(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255
             THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
                + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT)
        END AS ip_num
    FROM oaccepted
), prec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp"
    FROM payment_log
), pobj AS (
    SELECT *, CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE false END AS is_object
    FROM prec
), pfields AS (
    SELECT topic, "partition", "offset", value, "timestamp", is_object,
        CASE WHEN is_object THEN json_extract_string(value, '$.date') END AS date_text,
        CASE WHEN is_object THEN json_extract_string(value, '$.phoneNum') END AS phone,
        CASE WHEN is_object THEN json_extract_string(value, '$.money') END AS money_text,
        CASE WHEN is_object THEN json_type(value::JSON, '$.money') IN ('DOUBLE', 'BIGINT', 'UBIGINT') END AS money_is_number
    FROM pobj
), ptyped AS (
    SELECT *,
        CAST(try_strptime(substr(date_text, 1, 10), '%Y-%m-%d') AS DATE) AS day,
        substr(date_text, 1, 7) AS month,
        CASE WHEN money_is_number OR regexp_full_match(money_text, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(money_text AS DECIMAL(18,2)) END AS amount
    FROM pfields
), pchecked AS (
    SELECT *,
        CASE WHEN NOT is_object THEN 'bad_json'
             WHEN day IS NULL OR length(date_text) < 10 THEN 'bad_date'
             WHEN phone IS NULL THEN 'no_phone'
             WHEN amount IS NULL THEN 'bad_money'
        END AS reason
    FROM ptyped
), pay AS (
    SELECT topic, "partition", "offset", phone, date_text, day, month, amount, "timestamp"
    FROM pchecked WHERE reason IS NULL
), outcome AS (
    SELECT topic, reason IS NULL AS ok FROM checked
    UNION ALL SELECT topic, reason IS NULL FROM ochecked
    UNION ALL SELECT topic, reason IS NULL FROM pchecked
), raw AS (
    SELECT topic, count(*) AS n FROM recharge_log GROUP BY topic
    UNION ALL SELECT topic, count(*) FROM order_log GROUP BY topic
    UNION ALL SELECT topic, count(*) FROM payment_log GROUP BY topic
)
SELECT o.topic, CAST(count(*) AS BIGINT) AS records,
    CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS accepted,
    CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS rejected,
    CAST(any_value(r.n) - count(*) AS BIGINT) AS repeated_offsets
FROM outcome o JOIN raw r ON r.topic = o.topic
GROUP BY o.topic
