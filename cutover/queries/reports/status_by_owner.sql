-- uses: task_states
SELECT type_task, related_to, status, count(*) AS n_tasks,
       row_number() OVER (
           PARTITION BY type_task
           ORDER BY related_to NULLS FIRST,
               list_position(['done', 'committed', 'ready', 'waiting'], status) NULLS LAST, status
       ) AS sort_no
FROM task_states
GROUP BY type_task, related_to, status
