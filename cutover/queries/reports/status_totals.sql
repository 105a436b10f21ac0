-- uses: task_states
SELECT status, count(*) AS n_tasks,
       row_number() OVER (
           ORDER BY list_position(['done', 'committed', 'ready', 'waiting'], status) NULLS LAST,
               status
       ) AS sort_no
FROM task_states
GROUP BY status
