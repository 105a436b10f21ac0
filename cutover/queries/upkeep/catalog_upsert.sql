-- uses: normalize_register
WITH stored AS (SELECT DISTINCT * FROM product_catalog WHERE id_product IS NOT NULL),
delivered AS (SELECT DISTINCT * FROM normalize_register WHERE id_product IS NOT NULL),
differing AS ((FROM stored EXCEPT FROM delivered) UNION (FROM delivered EXCEPT FROM stored))
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN delivered USING (id_product)
UNION ALL
SELECT *, CASE WHEN id_product NOT IN (SELECT id_product FROM stored) THEN 'inserted'
               WHEN id_product IN (SELECT id_product FROM differing) THEN 'updated'
               ELSE 'unchanged' END
FROM delivered
