-- uses: task_states, catalog_upsert
WITH new_states AS (WITH product_catalog AS (FROM catalog_upsert) FROM ({{task_states}})),
new_dependencies AS (WITH product_catalog AS (FROM catalog_upsert) FROM ({{dependencies}})),
gained AS (
    SELECT id_task, count(*) AS n FROM (FROM new_dependencies EXCEPT FROM dependencies) GROUP BY ALL
),
lost AS (
    SELECT id_task, count(*) AS n FROM (FROM dependencies EXCEPT FROM new_dependencies) GROUP BY ALL
)
SELECT id_task,
       CASE WHEN old.status IS NULL THEN 'added'
            WHEN new.status IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome,
       old.status AS old_status, new.status AS new_status,
       coalesce(gained.n, 0) AS n_gained, coalesce(lost.n, 0) AS n_lost,
       outcome = 'changed' AND old.related_to IS DISTINCT FROM new.related_to AS renamed
FROM task_states old
FULL JOIN new_states new USING (id_task)
LEFT JOIN gained USING (id_task)
LEFT JOIN lost USING (id_task)
WHERE renamed OR old_status IS DISTINCT FROM new_status OR n_gained + n_lost > 0
