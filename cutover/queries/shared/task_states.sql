-- Every task with what was last reported on it, and the status that follows.
-- uses: tasks, dependencies, latest_status
WITH startable AS (
    SELECT id_task
    FROM dependencies LEFT JOIN latest_status ON task = prerequisite
    GROUP BY id_task
    HAVING bool_and(status IS NOT DISTINCT FROM 'done')
)
SELECT tasks.*, latest_status.status AS reported, batch_seq, row_seq,
       coalesce(reported, if(id_task IN (FROM startable), 'ready', 'waiting')) AS status
FROM tasks LEFT JOIN latest_status ON task = id_task
