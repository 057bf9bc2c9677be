WITH ev AS (SELECT DISTINCT ON (event_id) * FROM run_events ORDER BY event_id), st AS (SELECT run_id, min(event_time) AS started_at FROM ev WHERE kind = 'start' GROUP BY run_id), fin AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) AS rn FROM ev WHERE kind = 'finish') WHERE rn = 1)
SELECT st.run_id, st.started_at, f.event_time AS finished_at, coalesce(f.status, 'running') AS status,
  CASE WHEN f.run_id IS NULL THEN 0 ELSE f.raw_inserted_rows END AS raw_inserted_rows,
  CASE WHEN f.run_id IS NULL THEN 0 ELSE f.fact_affected_rows END AS fact_affected_rows,
  CASE WHEN f.run_id IS NULL THEN 0 ELSE f.mart_hourly_rows END AS mart_hourly_rows,
  CASE WHEN f.run_id IS NULL THEN 0 ELSE f.mart_top_movers_rows END AS mart_top_movers_rows,
  f.error_message
FROM st LEFT JOIN fin f USING (run_id)
