-- uses: fact_sales
SELECT f.* REPLACE (any_customer.customer_key AS customer_key, any_product.product_key AS product_key)
FROM fact_sales f
JOIN dim_customer c ON c.customer_key = f.customer_key
JOIN dim_product p ON p.product_key = f.product_key
JOIN dim_customer any_customer ON any_customer.sold_to_customer IS NOT DISTINCT FROM c.sold_to_customer
JOIN dim_product any_product ON any_product.material_id IS NOT DISTINCT FROM p.material_id
