-- Every vertex with the attributes that its type gives it.
-- uses: load_plan
SELECT type, name,
       array_to_string(CASE type
           WHEN 'SOURCE' THEN ['System: ' || name]
           WHEN 'PRODUCT' THEN ['ID: ' || name, 'Name: ' || coalesce(name_product, 'None'),
                                'Status: ' || coalesce(status_product, 'None')]
           ELSE ['ID: ' || name, 'Description: ' || coalesce(description, 'None'),
                 'Type: ' || type_task] END, chr(10)) AS title,
       CASE type WHEN 'SOURCE' THEN 'database' WHEN 'TASK' THEN 'square'
           ELSE 'hexagon' END AS shape,
       if('SOURCE' IN (type, type_task), '#fbed8f', '#8962ad') AS color,
       true AS shadow
FROM load_plan
