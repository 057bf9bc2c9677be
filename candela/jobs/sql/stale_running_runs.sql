WITH ev AS (SELECT DISTINCT ON (event_id) * FROM run_events ORDER BY event_id), st AS (SELECT run_id, min(event_time) AS started_at FROM ev WHERE kind = 'start' GROUP BY run_id), fin AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) AS rn FROM ev WHERE kind = 'finish') WHERE rn = 1), latest AS (SELECT max(event_time) AS t FROM run_events)
SELECT st.run_id, st.started_at, CAST(floor((epoch_us(latest.t) - epoch_us(st.started_at)) / 1000000) AS BIGINT) AS running_seconds
FROM st, latest WHERE st.run_id NOT IN (SELECT run_id FROM ev WHERE kind = 'finish') AND st.started_at < latest.t - INTERVAL 2 HOUR
