WITH ev AS (SELECT DISTINCT ON (event_id) * FROM run_events ORDER BY event_id), st AS (SELECT run_id, min(event_time) AS started_at FROM ev WHERE kind = 'start' GROUP BY run_id), fin AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) AS rn FROM ev WHERE kind = 'finish') WHERE rn = 1), runs AS (SELECT st.run_id, st.started_at, f.event_time AS finished_at, coalesce(f.status, 'running') AS outcome, f.run_id IS NOT NULL AS finished
  FROM st LEFT JOIN fin f USING (run_id))
SELECT CAST(started_at AS DATE) AS run_date, count(*) AS runs, count(*) FILTER (WHERE outcome = 'success') AS succeeded,
  count(*) FILTER (WHERE outcome = 'failed') AS failed, count(*) FILTER (WHERE outcome = 'running') AS running,
  avg(CASE WHEN finished THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 END) AS avg_duration_seconds
FROM runs GROUP BY ALL
