-- Every log entry with its UTC and local time, its message and the pieces of the message's body.
WITH cut AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            log_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z'
        ) AND log_time NOT LIKE '0000%'
        THEN try_cast(left(rtrim(log_time, 'Z'), 26) AS TIMESTAMP) END AS utc_time,
        strpos(text_payload, '[LOG_DE_START]') AS opens,
        strpos(text_payload, '[LOG_DE_END]') AS closes,
        CASE WHEN opens > 0 AND closes > opens
            THEN substr(text_payload, opens, closes - opens + length('[LOG_DE_END]'))
            ELSE text_payload END AS message
    FROM app_logs
), bracketed AS (
    SELECT *,
        strpos(message, ']') AS first_close,
        length(message) + 1 - strpos(reverse(message), '[') AS last_open,
        substr(message, first_close + 1, greatest(last_open - first_close - 1, 0)) AS body
    FROM cut
), pieces AS (
    -- In the pattern, _ stands for the Unicode white space characters.
    SELECT *, regexp_extract(
        body,
        replace('(?s)^[_]*([^_]*)[_]*([^_]*)[_]*(.*?)[_]*$', '_', '\t-\r\x{85}\p{Z}'),
        ['user_id', 'action', 'argument']
    ) AS piece
    FROM bracketed
)
SELECT entry_id, received_at, resource, text_payload, utc_time, message, body,
    date_trunc('second', utc_time + INTERVAL 7 HOUR) AS event_time,
    CAST(utc_time + INTERVAL 7 HOUR AS DATE) AS local_day,
    nullif(piece.user_id, '') AS user_id,
    nullif(piece.action, '') AS action,
    nullif(piece.argument, '') AS argument
FROM pieces
