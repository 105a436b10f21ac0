-- uses: task_states
SELECT type_task, status, count(*) AS n_tasks,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY type_task) AS pct,
       row_number() OVER (
           PARTITION BY type_task
           ORDER BY list_position(['done', 'committed', 'ready', 'waiting'], status) NULLS LAST,
               status
       ) AS sort_no
FROM task_states
GROUP BY type_task, status
