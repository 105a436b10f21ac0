-- uses: product_states
WITH labelled AS (
    SELECT *, unnest(['scrum_team', 'po', 'location', 'in_external_delivery', 'all']) AS dimension,
           unnest([scrum_team, po, location, in_external_delivery, 'Total']) AS label
    FROM product_states
)
SELECT dimension, label, count(*) AS n_products, count(*) FILTER (finished) AS n_finished,
       sum(n_tasks)::BIGINT AS n_tasks, sum(n_done)::BIGINT AS n_done,
       sum(n_committed)::BIGINT AS n_committed, sum(n_ready)::BIGINT AS n_ready,
       100.0 * sum(n_done) / nullif(sum(n_tasks), 0) AS pct_done
FROM labelled
GROUP BY dimension, label
