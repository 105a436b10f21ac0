-- uses: product_upstream, task_states
SELECT id_product, count(*) FILTER (type = 'SOURCE') AS n_sources,
       count(status) AS n_tasks,
       count(*) FILTER (status = 'done') AS n_done,
       count(*) FILTER (status = 'committed') AS n_committed,
       count(*) FILTER (status = 'ready') AS n_ready,
       count(*) FILTER (status = 'waiting') AS n_waiting,
       count(*) FILTER (status NOT IN ('done', 'committed', 'ready', 'waiting')) AS n_other,
       100.0 * n_done / nullif(n_tasks, 0) AS pct_done
FROM product_upstream
LEFT JOIN (SELECT 'TASK' AS type, id_task AS name, status FROM task_states) USING (type, name)
GROUP BY id_product
