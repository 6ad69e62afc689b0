-- uses: fact_sales, upsert_customers
SELECT
    customer_key, u.* EXCLUDE (last_change_id, in_master), d.sales_organization, d.distribution_channel,
    count(*) AS line_count, sum(amount) AS revenue
FROM dim_customer d
JOIN upsert_customers u ON u.sold_to_customer = d.sold_to_customer
JOIN fact_sales USING (customer_key)
WHERE coalesce(d.customer_name, d.customer_city, d.customer_country, d.customer_segment, d.customer_group) IS NULL
    AND coalesce(u.customer_name, u.customer_city, u.customer_country, u.customer_segment, u.customer_group) IS NOT NULL
GROUP BY ALL
