-- uses: links
SELECT source, regexp_replace(lower(source), '[\pZ\t-\r\x85_-]', '', 'g') AS folded,
       count(*) AS n_products,
       first(source) OVER (PARTITION BY folded ORDER BY n_products DESC, source) AS preferred
FROM links
GROUP BY source
QUALIFY folded <> '' AND count(*) OVER (PARTITION BY folded) > 1
