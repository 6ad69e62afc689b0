-- uses: dim_product, merged_dim_product
SELECT * FROM dim_product
UNION ALL
SELECT (SELECT count(*) FROM dim_product) + row_number() OVER (ORDER BY added), *
FROM (
    SELECT * EXCLUDE (product_key) FROM merged_dim_product
    EXCEPT SELECT * EXCLUDE (product_key) FROM dim_product
) added
