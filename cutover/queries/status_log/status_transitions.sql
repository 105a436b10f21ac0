-- uses: update_sequence, tasks
SELECT step, previous AS from_status, status AS to_status, count(*) AS n_transitions,
       count(DISTINCT task) AS n_tasks
FROM update_sequence JOIN tasks ON task = id_task
WHERE status IS DISTINCT FROM previous
GROUP BY ALL
