-- Every lead time, of which approx_lead_times estimates percentiles.
-- uses: tasks
WITH starts AS (
    SELECT task, min(reported_at) AS started_at
    FROM status_updates
    WHERE status = 'committed'
    GROUP BY task
)
SELECT step, (epoch_us(min(reported_at)) - epoch_us(started_at)) // 1000000 AS seconds
FROM starts JOIN status_updates USING (task) JOIN tasks ON task = id_task
WHERE status = 'done' AND reported_at >= started_at
GROUP BY task, step, started_at
