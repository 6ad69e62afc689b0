-- uses: customer_states
SELECT
    * EXCLUDE (valid_from, change_id),
    change_id AS last_change_id,
    bool_or(change_id IS NULL) OVER (PARTITION BY sold_to_customer) AS in_master
FROM customer_states
QUALIFY row_number() OVER (PARTITION BY sold_to_customer ORDER BY valid_from DESC NULLS LAST) = 1
