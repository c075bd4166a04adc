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
), dict_lines AS (
    SELECT line_no, string_split(rtrim(line, ' '), ' ') AS t FROM province_lines
), dict AS (
    SELECT t[1] AS code, arg_max(t[2], line_no) AS name FROM dict_lines WHERE len(t) >= 2 GROUP BY t[1]
)
SELECT p.day, coalesce(d.name, '') AS province, CAST(count(*) AS BIGINT) AS orders,
    CAST(count(*) FILTER (WHERE p.is_success) AS BIGINT) AS successes,
    CAST(count(*) FILTER (WHERE p.is_failed) AS BIGINT) AS failed_orders,
    CAST(coalesce(sum(p.paid), 0) AS DECIMAL(38,2)) AS amount
FROM present p LEFT JOIN dict d ON d.code = p.province_code
GROUP BY 1, 2
