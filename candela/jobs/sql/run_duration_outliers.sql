WITH ev AS (SELECT DISTINCT ON (event_id) * FROM run_events ORDER BY event_id),
runs AS (SELECT run_id, min(event_time) FILTER (WHERE kind = 'start') AS started_at, max(event_time) FILTER (WHERE kind = 'finish') AS finished_at FROM ev GROUP BY run_id),
timed AS (SELECT run_id, started_at, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds FROM runs WHERE started_at IS NOT NULL AND finished_at IS NOT NULL)
SELECT a.run_id, a.started_at, a.duration_seconds, median(b.duration_seconds) AS trailing_median_seconds
FROM timed a JOIN timed b ON CAST(b.started_at AS DATE) = CAST(a.started_at AS DATE) AND b.started_at < a.started_at
GROUP BY ALL HAVING a.duration_seconds > 3 * median(b.duration_seconds)
