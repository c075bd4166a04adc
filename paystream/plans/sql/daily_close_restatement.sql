WITH recharged AS (
    WITH rec AS (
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
    )
    SELECT topic, day, paid AS amount, "timestamp" FROM facts WHERE is_success
), paid AS (
    WITH rec AS (
        SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value, "timestamp"
        FROM payment_log
    ), obj AS (
        SELECT *, CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE false END AS is_object
        FROM rec
    ), fields AS (
        SELECT topic, "partition", "offset", value, "timestamp", is_object,
            CASE WHEN is_object THEN json_extract_string(value, '$.date') END AS date_text,
            CASE WHEN is_object THEN json_extract_string(value, '$.phoneNum') END AS phone,
            CASE WHEN is_object THEN json_extract_string(value, '$.money') END AS money_text,
            CASE WHEN is_object THEN json_type(value::JSON, '$.money') IN ('DOUBLE', 'BIGINT', 'UBIGINT') END AS money_is_number
        FROM obj
    ), typed AS (
        SELECT *,
            CAST(try_strptime(substr(date_text, 1, 10), '%Y-%m-%d') AS DATE) AS day,
            substr(date_text, 1, 7) AS month,
            CASE WHEN money_is_number OR regexp_full_match(money_text, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(money_text AS DECIMAL(18,2)) END AS amount
        FROM fields
    ), checked AS (
        SELECT *,
            CASE WHEN NOT is_object THEN 'bad_json'
                 WHEN day IS NULL OR length(date_text) < 10 THEN 'bad_date'
                 WHEN phone IS NULL THEN 'no_phone'
                 WHEN amount IS NULL THEN 'bad_money'
            END AS reason
        FROM typed
    ), pay AS (
        SELECT topic, "partition", "offset", phone, date_text, day, month, amount, "timestamp"
        FROM checked WHERE reason IS NULL
    )
    SELECT topic, day, amount, "timestamp" FROM pay
), arrived AS (
    SELECT *, CAST("timestamp" AS TIMESTAMP) >= CAST(day + 1 AS TIMESTAMP) AS late
    FROM (SELECT * FROM recharged UNION ALL SELECT * FROM paid)
)
SELECT topic, day,
    CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS closed_records,
    CAST(coalesce(sum(amount) FILTER (WHERE NOT late), 0) AS DECIMAL(38,2)) AS closed_amount,
    CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_records,
    CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS DECIMAL(38,2)) AS late_amount,
    max("timestamp") AS settled_at
FROM arrived GROUP BY topic, day
