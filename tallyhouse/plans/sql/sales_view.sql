-- uses: fact_sales, dim_date
SELECT
    f.*,
    c.* EXCLUDE (customer_key, sales_organization, distribution_channel),
    c.sales_organization AS sales_organization_customer,
    c.distribution_channel AS distribution_channel_customer,
    p.* EXCLUDE (product_key),
    d.* EXCLUDE (date_key)
FROM fact_sales f
LEFT JOIN dim_customer c USING (customer_key)
LEFT JOIN dim_product p USING (product_key)
LEFT JOIN dim_date d USING (date_key)
