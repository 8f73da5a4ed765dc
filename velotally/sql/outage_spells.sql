-- Every hour of a feed's span gets a state; an unbroken run of equal states is one spell.
SELECT feed_id, state, min(ts) AS first_hour, max(ts) AS last_hour, count(*) AS hours
FROM (
  SELECT feed_id, state, ts, ts - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY feed_id, state ORDER BY ts) AS run
  FROM (
    SELECT span.feed_id, span.ts, CASE WHEN c.ts IS NULL THEN 'missing' WHEN c.cnt = 0 THEN 'zero' END AS state
    FROM (SELECT feed_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM current_rows GROUP BY feed_id) span
    LEFT JOIN current_rows c ON c.feed_id = span.feed_id AND c.ts = span.ts
  )
  WHERE state IS NOT NULL
)
GROUP BY feed_id, state, run
