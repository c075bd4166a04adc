WITH logs AS (
    SELECT topic, "partition", "offset", value FROM recharge_log
    UNION ALL SELECT topic, "partition", "offset", value FROM order_log
    UNION ALL SELECT topic, "partition", "offset", value FROM payment_log
), rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM logs
)
SELECT topic, value, CAST(count(*) AS BIGINT) AS copies FROM rec GROUP BY topic, value HAVING count(*) >= 2
