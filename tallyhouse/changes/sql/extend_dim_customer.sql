-- uses: dim_customer, merged_dim_customer
SELECT
    d.*,
    EXISTS (FROM (SELECT * EXCLUDE (customer_key) FROM merged_dim_customer) m WHERE m IS NOT DISTINCT FROM (
        d.sold_to_customer, d.customer_name, d.customer_city, d.customer_country, d.customer_segment, d.customer_group,
        d.sales_organization, d.distribution_channel
    )) AS in_use
FROM (
    SELECT *, false AS is_new FROM dim_customer
    UNION ALL
    SELECT (SELECT count(*) FROM dim_customer) + row_number() OVER (ORDER BY added), *, true
    FROM (
        SELECT * EXCLUDE (customer_key) FROM merged_dim_customer
        EXCEPT SELECT * EXCLUDE (customer_key) FROM dim_customer
    ) added
) d
