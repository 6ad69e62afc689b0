WITH RECURSIVE firms AS (
    SELECT
        sold_to_customer, customer_country, customer_city,
        regexp_replace(
            translate(customer_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[\pZ\t-\r\x{85}]+', ' ', 'g'
        ) AS name
    FROM (SELECT clean_text(COLUMNS(*)) FROM erp_customers)
    WHERE sold_to_customer IS NOT NULL
), links AS (
    -- levenshtein counts bytes, so it only narrows the pairs down. The test by position counts code points.
    SELECT a.sold_to_customer AS one, b.sold_to_customer AS other
    FROM firms a
    JOIN firms b USING (customer_country, customer_city)
    WHERE CASE WHEN abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 4 THEN list_bool_or([
        a.name[:i] = b.name[:i]
            AND (a.name[i + 2:] = b.name[i + 2:] OR a.name[i + 1:] = b.name[i + 2:] OR a.name[i + 2:] = b.name[i + 1:])
        FOR i IN range(length(a.name) + 1)
    ]) END
), reached AS (
    SELECT sold_to_customer, sold_to_customer AS member FROM firms
    UNION
    SELECT sold_to_customer, other FROM reached JOIN links ON one = member
)
SELECT sold_to_customer, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reached
GROUP BY sold_to_customer
