-- uses: decoded
SELECT stream, sender_id, sum(n)::BIGINT AS messages, (sum(n) FILTER (is_flaw))::BIGINT AS flawed_messages,
       first(outcome ORDER BY n DESC, outcome) FILTER (is_flaw) AS main_reason
FROM (SELECT stream, sender_id, outcome, outcome NOT IN ('counted', 'not_free') AS is_flaw, count(*) AS n
      FROM decoded GROUP BY ALL)
GROUP BY ALL
HAVING bool_or(is_flaw)
