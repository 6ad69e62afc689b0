-- uses: clean_lines
SELECT
    sold_to_customer, material_id, count(*) AS order_days,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    min(gap)::INT AS min_gap_days, max(gap)::INT AS max_gap_days, avg(gap) AS mean_gap_days
FROM (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY sold_to_customer, material_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT sold_to_customer, material_id, order_date FROM clean_lines)
    WHERE sold_to_customer IS NOT NULL AND material_id IS NOT NULL
)
GROUP BY sold_to_customer, material_id
HAVING count(*) > 1
