-- The vertex that each requested name stands for.
-- uses: load_plan
SELECT view_kind, name AS root,
       arg_min(type, list_position(['SOURCE', 'PRODUCT', 'TASK'], type)) AS type
FROM inspect_requests JOIN load_plan ON name = vertex_name
GROUP BY view_kind, name
