-- Breadth-first search from every product against the edges.
-- uses: owners, typed_edges
WITH RECURSIVE reached(id_product, type, name, hops) USING KEY (id_product, type, name) AS (
    SELECT worked_on, type_task, worked_on, 0 FROM owners WHERE type_task = 'PRODUCT'
    UNION ALL
    SELECT DISTINCT r.id_product, e.source_type, e.source, r.hops + 1
    FROM reached r
    JOIN typed_edges e ON e.target_type = r.type AND e.target = r.name
    ANTI JOIN recurring.reached seen
        ON seen.id_product = r.id_product AND seen.type = e.source_type AND seen.name = e.source
)
SELECT * FROM reached
