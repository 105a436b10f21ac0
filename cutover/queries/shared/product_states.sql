-- Every product with the counts of its own tasks.
-- uses: task_states
SELECT products.*, count(status) AS n_tasks,
       count(*) FILTER (status = 'done') AS n_done,
       count(*) FILTER (status = 'committed') AS n_committed,
       count(*) FILTER (status = 'ready') AS n_ready,
       count(*) FILTER (status <> 'done') = 0 AS finished
FROM products
LEFT JOIN (FROM task_states WHERE type_task = 'PRODUCT') ON worked_on = id_product
GROUP BY ALL
