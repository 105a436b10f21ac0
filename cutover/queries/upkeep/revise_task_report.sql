-- uses: catalog_upsert
WITH states AS (WITH product_catalog AS (FROM catalog_upsert) FROM ({{task_states}})),
needs AS (WITH product_catalog AS (FROM catalog_upsert) FROM ({{dependencies}}))
SELECT task.id_task, task.type_task, task.worked_on, task.related_to, task.status,
       count(prerequisite) AS n_prerequisites,
       count(*) FILTER (earlier.status = 'done') AS n_done_prerequisites
FROM states task
LEFT JOIN needs USING (id_task)
LEFT JOIN states earlier ON earlier.id_task = prerequisite
GROUP BY ALL
