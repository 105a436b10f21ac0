-- uses: tasks
WITH updates AS (SELECT DISTINCT task, batch_seq, row_seq FROM status_updates),
names AS (SELECT worked_on AS name FROM owners UNION ALL SELECT id_task FROM tasks),
needs AS (SELECT DISTINCT id_task, unnest(depends_on) AS needed FROM task_template),
occurrences(problem, subject) AS (
    SELECT 'null_product_id', '' FROM product_catalog WHERE id_product IS NULL
    UNION ALL SELECT 'no_sources', id_product FROM products ANTI JOIN links USING (id_product)
    UNION ALL SELECT 'empty_source', id_product FROM links WHERE source = ''
    UNION ALL SELECT 'name_clash', name FROM names QUALIFY count(*) OVER (PARTITION BY name) > 1
    UNION ALL SELECT if(task IS NULL, 'null_task', 'unknown_task'), coalesce(task, '')
              FROM updates ANTI JOIN tasks ON task = id_task
    UNION ALL SELECT 'undefined_step', needed FROM needs
              WHERE needed NOT IN (SELECT id_task FROM task_template)
    UNION ALL SELECT 'unknown_type', id_task FROM task_template
              WHERE type_task NOT IN ('SOURCE', 'PRODUCT')
)
SELECT problem, subject, count(*) AS n FROM occurrences GROUP BY ALL
