-- The whole transitive closure, counted.
-- uses: dependencies
WITH RECURSIVE reached(origin, id_task) AS (
    SELECT id_task, id_task FROM tasks
    UNION
    SELECT origin, d.id_task FROM reached r JOIN dependencies d ON d.prerequisite = r.id_task
)
SELECT origin AS id_task, count(*) - 1 AS n_tasks,
       count(DISTINCT worked_on) FILTER (type_task = 'PRODUCT') AS n_products,
       count(DISTINCT worked_on) FILTER (type_task = 'SOURCE') AS n_sources
FROM reached JOIN tasks USING (id_task)
GROUP BY origin
