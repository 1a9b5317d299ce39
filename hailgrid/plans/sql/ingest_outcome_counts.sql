-- uses: decoded
SELECT stream, publish_window, outcome, count(*) AS messages FROM decoded GROUP BY ALL
