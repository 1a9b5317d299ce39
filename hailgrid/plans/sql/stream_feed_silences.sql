-- uses: messages
WITH gaps AS (
    SELECT stream, lag(publish_time) OVER (PARTITION BY stream ORDER BY publish_time) AS silent_from,
           publish_time AS silent_until
    FROM messages
    QUALIFY silent_until > silent_from + INTERVAL 600 SECOND
)
SELECT *, date_diff('microsecond', silent_from, silent_until) // 1000000 AS silent_seconds,
       (SELECT count(*) FROM messages WHERE publish_time > silent_from AND publish_time < silent_until)
           AS other_messages
FROM gaps
