-- The edges along which work flows, with the type of the vertex at each end.
-- uses: export_graph
SELECT *, if(type = 'SOURCE_TASK', 'SOURCE', 'TASK') AS source_type,
       if(type = 'PRODUCT_TASK', 'PRODUCT', 'TASK') AS target_type
FROM export_graph
WHERE type <> 'SOURCE_PRODUCT'
