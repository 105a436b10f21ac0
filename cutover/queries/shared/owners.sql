-- All products and sources.
-- uses: products, links
SELECT 'PRODUCT' AS type_task, id_product AS worked_on, name_product, status_product, scrum_team,
       if(name_product = '', id_product, name_product) AS related_to
FROM products
UNION ALL BY NAME
SELECT DISTINCT 'SOURCE' AS type_task, source AS worked_on, source AS related_to FROM links
