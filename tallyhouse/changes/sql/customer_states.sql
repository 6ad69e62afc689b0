-- Each customer's master row, and its deciding change of each instant.
SELECT *, NULL::TIMESTAMP AS valid_from, NULL::BIGINT AS change_id
FROM (SELECT clean_text(COLUMNS(*)) FROM erp_customers)
WHERE sold_to_customer IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sold_to_customer
    ORDER BY customer_name, customer_city, customer_country, customer_segment, customer_group
) = 1
UNION ALL
SELECT *
FROM (SELECT clean_text(COLUMNS('customer')), changed_at, change_id FROM erp_customer_changes)
WHERE sold_to_customer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sold_to_customer, changed_at ORDER BY change_id DESC) = 1
