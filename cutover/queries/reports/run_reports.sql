-- uses: template_view, source_product_view, full_status_view, typed_edges
-- uses: task_report, dashboard_tables
WITH RECURSIVE inspected(type, name) AS (
    SELECT arg_min(type, list_position(['SOURCE', 'PRODUCT', 'TASK'], type)), name
    FROM load_plan WHERE name = '12355' GROUP BY name
    UNION
    SELECT e.source_type, e.source
    FROM inspected v JOIN typed_edges e ON e.target_type = v.type AND e.target = v.name
),
written(output_name, kind) AS (
    SELECT 'template_view', kind FROM template_view
    UNION ALL SELECT 'source_product_view', kind FROM source_product_view
    UNION ALL SELECT 'full_view', kind FROM full_view
    UNION ALL SELECT 'full_status_view', kind FROM full_status_view
    UNION ALL SELECT 'product_status_view', 'vertex' FROM inspected
    UNION ALL SELECT 'product_status_view', 'edge' FROM typed_edges e
              JOIN inspected a ON a.type = e.source_type AND a.name = e.source
              JOIN inspected b ON b.type = e.target_type AND b.name = e.target
    UNION ALL SELECT 'task_report', 'row' FROM task_report
    UNION ALL SELECT 'dashboard_tables', 'row' FROM dashboard_tables
),
outputs(output_name) AS (
    SELECT unnest(['template_view', 'source_product_view', 'full_view', 'full_status_view',
                   'product_status_view', 'task_report', 'dashboard_tables'])
)
SELECT output_name, count(kind) AS n_rows, count(*) FILTER (kind = 'vertex') AS n_vertices,
       count(*) FILTER (kind = 'edge') AS n_edges
FROM outputs LEFT JOIN written USING (output_name)
GROUP BY output_name
