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
SELECT day, CAST(sum(amount) AS DECIMAL(38,2)) AS amount, CAST(count(*) AS BIGINT) AS payments FROM pay GROUP BY day
