-- One row per product, with the greatest of its names and labels.
SELECT id_product, max(name_product) AS name_product,
       first(status_product ORDER BY name_product DESC NULLS LAST, status_product DESC NULLS LAST)
           AS status_product,
       max(scrum_team) AS scrum_team, max(po) AS po, max(location) AS location,
       max(in_external_delivery) AS in_external_delivery
FROM product_catalog
WHERE id_product IS NOT NULL
GROUP BY id_product
