WITH RECURSIVE contacts AS (
    SELECT DISTINCT id, unnest([
        'email ' || nullif(
            lower(regexp_replace(email, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')), ''
        ),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM db_users
), links AS (
    SELECT DISTINCT a.id AS member, b.id AS neighbour
    FROM contacts AS a JOIN contacts AS b USING (contact)
), reached AS (
    SELECT id AS user_id, id AS member FROM db_users
    UNION
    SELECT user_id, neighbour FROM reached JOIN links USING (member)
)
SELECT user_id, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reached
GROUP BY ALL
