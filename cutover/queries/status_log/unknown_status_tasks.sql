-- uses: distinct_updates, tasks
SELECT batch_seq, row_seq, task, status, count(alike.id_task) AS n_candidates,
       min(alike.id_task) AS suggestion
FROM distinct_updates
ANTI JOIN tasks ON task = tasks.id_task
LEFT JOIN tasks alike ON regexp_replace(lower(task), '[\pZ\t-\r\x85_-]', '', 'g')
    = regexp_replace(lower(alike.id_task), '[\pZ\t-\r\x85_-]', '', 'g')
GROUP BY ALL
