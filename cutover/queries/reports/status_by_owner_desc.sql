-- uses: status_by_owner
SELECT type_task, related_to, status, n_tasks,
       row_number() OVER (
           PARTITION BY type_task ORDER BY related_to DESC NULLS FIRST, status_by_owner.sort_no
       ) AS sort_no
FROM status_by_owner
