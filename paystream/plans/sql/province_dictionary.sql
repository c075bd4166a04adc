WITH x AS (SELECT 1), dict_lines AS (
    SELECT line_no, string_split(rtrim(line, ' '), ' ') AS t FROM province_lines
), dict AS (
    SELECT t[1] AS code, arg_max(t[2], line_no) AS name FROM dict_lines WHERE len(t) >= 2 GROUP BY t[1]
)
SELECT code, name FROM dict
