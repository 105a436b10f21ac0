-- uses: task_states
SELECT t.id_task AS step, t.description, t.type_task,
       count(status) AS n_tasks,
       count(*) FILTER (status = 'done') AS n_done,
       count(*) FILTER (status = 'committed') AS n_committed,
       count(*) FILTER (status = 'ready') AS n_ready,
       count(*) FILTER (status = 'waiting') AS n_waiting,
       count(*) FILTER (status NOT IN ('done', 'committed', 'ready', 'waiting')) AS n_other,
       100.0 * n_done / nullif(n_tasks, 0) AS pct_done
FROM task_template t LEFT JOIN task_states ON task_states.step = t.id_task
GROUP BY t.id_task, t.description, t.type_task
