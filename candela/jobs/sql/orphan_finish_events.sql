WITH ev AS (SELECT DISTINCT ON (event_id) * FROM run_events ORDER BY event_id)
SELECT event_id, run_id, event_time, status FROM ev WHERE kind = 'finish'
  AND run_id NOT IN (SELECT run_id FROM ev WHERE kind = 'start')
