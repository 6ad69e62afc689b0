-- The fact of a full rebuild, with its keys translated to those of the extended dimensions.
-- uses: merged_fact_sales, extend_dim_customer, extend_dim_product
SELECT f.* REPLACE (kept_customer.customer_key AS customer_key, kept_product.product_key AS product_key)
FROM merged_fact_sales f
JOIN (SELECT customer_key, [UNPACK(COLUMNS(* EXCLUDE (customer_key)))] AS attributes FROM merged_dim_customer) c
    ON c.customer_key = f.customer_key
JOIN (SELECT product_key, [UNPACK(COLUMNS(* EXCLUDE (product_key)))] AS attributes FROM merged_dim_product) p
    ON p.product_key = f.product_key
JOIN (
    SELECT customer_key, [UNPACK(COLUMNS(* EXCLUDE (customer_key, is_new, in_use)))] AS attributes
    FROM extend_dim_customer
) kept_customer ON kept_customer.attributes IS NOT DISTINCT FROM c.attributes
JOIN (
    SELECT product_key, [UNPACK(COLUMNS(* EXCLUDE (product_key)))] AS attributes FROM extend_dim_product
) kept_product ON kept_product.attributes IS NOT DISTINCT FROM p.attributes
