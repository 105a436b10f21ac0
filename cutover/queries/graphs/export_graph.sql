-- uses: dependencies
SELECT 'SOURCE_PRODUCT' AS type, source, id_product AS target FROM links
UNION ALL SELECT 'SOURCE_TASK', worked_on, id_task FROM tasks WHERE type_task = 'SOURCE'
UNION ALL SELECT 'PRODUCT_TASK', id_task, worked_on FROM tasks WHERE type_task = 'PRODUCT'
UNION ALL SELECT 'TASK_DEPENDENCY', prerequisite, id_task FROM dependencies
