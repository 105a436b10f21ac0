-- Which source feeds which product.
-- uses: listings
SELECT DISTINCT source, id_product FROM listings
