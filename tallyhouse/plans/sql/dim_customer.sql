-- uses: clean_lines
SELECT
    row_number() OVER (
        ORDER BY sold_to_customer, customer_name, customer_city, customer_country, customer_segment, customer_group,
            sales_organization, distribution_channel
    ) AS customer_key,
    *
FROM (
    SELECT DISTINCT sold_to_customer, customer_name, customer_city, customer_country, customer_segment, customer_group,
        sales_organization, distribution_channel
    FROM clean_lines
)
