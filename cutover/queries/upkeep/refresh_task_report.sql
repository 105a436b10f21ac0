-- uses: task_states
WITH earlier_updates AS (
    FROM status_updates
    WHERE reported_at IS NULL
       OR reported_at <= (SELECT max(reported_at) - INTERVAL 14 DAY FROM status_updates)
),
earlier AS (WITH status_updates AS (FROM earlier_updates) FROM ({{task_states}}))
SELECT id_task, earlier.status AS old_status, later.status AS new_status,
       if(earlier.reported IS DISTINCT FROM later.reported, 'reported', 'derived') AS cause
FROM earlier JOIN task_states later USING (id_task)
WHERE old_status <> new_status
