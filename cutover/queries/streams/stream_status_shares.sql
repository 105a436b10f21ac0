-- uses: status_share
SELECT type_task, status, n_tasks, pct FROM status_share
