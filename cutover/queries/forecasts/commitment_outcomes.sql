-- Every commitment, whether it slipped, and whether the slip model learns from it or scores it.
-- uses: tasks
WITH starts AS (
    SELECT id_task, min(reported_at) AS started_at, started_at + INTERVAL 14 DAY AS due,
           (SELECT max(reported_at) FROM status_updates) AS now
    FROM status_updates JOIN tasks ON task = id_task
    WHERE status = 'committed' AND reported_at IS NOT NULL
    GROUP BY id_task
)
SELECT id_task,
       CASE WHEN due <= now THEN NOT EXISTS (
           FROM status_updates
           WHERE task = id_task AND status = 'done' AND reported_at BETWEEN started_at AND due
       ) END AS slipped,
       due <= now - INTERVAL 112 DAY AS is_learned,
       started_at > now - INTERVAL 112 DAY AS is_scored
FROM starts
