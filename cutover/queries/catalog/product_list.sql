SELECT id_product, name_product, status_product FROM product_catalog
