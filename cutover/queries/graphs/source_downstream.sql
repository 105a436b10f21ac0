-- Breadth-first search from every source along the edges.
-- uses: owners, typed_edges
WITH RECURSIVE reached(source, type, name, hops) USING KEY (source, type, name) AS (
    SELECT worked_on, type_task, worked_on, 0 FROM owners WHERE type_task = 'SOURCE'
    UNION ALL
    SELECT DISTINCT r.source, e.target_type, e.target, r.hops + 1
    FROM reached r
    JOIN typed_edges e ON e.source_type = r.type AND e.source = r.name
    ANTI JOIN recurring.reached seen
        ON seen.source = r.source AND seen.type = e.target_type AND seen.name = e.target
)
SELECT * FROM reached
