-- uses: product_states
SELECT source, count(*) AS n_products, count(*) FILTER (NOT finished) AS n_unfinished,
       min(id_product) FILTER (NOT finished) AS first_unfinished,
       bool_and(finished) AS releasable,
       (SELECT count(*) FROM task_states
        WHERE type_task = 'SOURCE' AND worked_on = source AND status <> 'done') AS n_open_tasks
FROM links JOIN product_states USING (id_product)
GROUP BY source
