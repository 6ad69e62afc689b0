-- uses: customer_states
SELECT
    sold_to_customer,
    row_number() OVER timeline::INT AS version_no,
    customer_name, customer_city, customer_country, customer_segment, customer_group,
    valid_from,
    lead(valid_from) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *, [customer_name, customer_city, customer_country, customer_segment, customer_group] AS state
    FROM customer_states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sold_to_customer ORDER BY valid_from NULLS FIRST)
)
WINDOW timeline AS (PARTITION BY sold_to_customer ORDER BY valid_from NULLS FIRST)
