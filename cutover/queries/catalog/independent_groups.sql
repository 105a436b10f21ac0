-- Every vertex takes over the smallest product id of its neighbours until nothing changes.
-- uses: owners
WITH RECURSIVE adjacent(type, name, other_type, other) AS (
    SELECT 'SOURCE', source, 'PRODUCT', id_product FROM links
    UNION ALL SELECT 'PRODUCT', id_product, 'SOURCE', source FROM links
),
labelled(type, name, group_id) USING KEY (type, name) AS (
    SELECT 'PRODUCT', id_product, id_product FROM products
    UNION ALL
    SELECT other_type, other, min(labelled.group_id)
    FROM labelled
    JOIN adjacent USING (type, name)
    LEFT JOIN recurring.labelled held ON held.type = other_type AND held.name = other
    WHERE held.group_id IS NULL OR labelled.group_id < held.group_id
    GROUP BY other_type, other
)
SELECT *, count(*) FILTER (type = 'SOURCE') OVER (PARTITION BY group_id) AS n_sources,
       count(*) FILTER (type = 'PRODUCT') OVER (PARTITION BY group_id) AS n_products
FROM labelled
