-- uses: clean_lines
WITH sold AS (
    SELECT
        product_category, material_id, year(order_date)::INT AS year,
        sum(order_quantity) AS q, sum(amount) AS r, r / q AS p
    FROM clean_lines
    WHERE product_category IS NOT NULL AND material_id IS NOT NULL
    GROUP BY product_category, material_id, year
)
SELECT
    product_category,
    year,
    sum(earlier.r) AS prior_revenue,
    sum(later.r) AS revenue,
    coalesce(sum((later.q - earlier.q) * earlier.p), 0) AS volume_effect,
    coalesce(sum((later.p - earlier.p) * later.q), 0) AS price_effect,
    coalesce(sum(later.r) FILTER (earlier.r IS NULL), 0) AS new_revenue,
    coalesce(sum(earlier.r) FILTER (later.r IS NULL), 0) AS lost_revenue
FROM sold later
FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM sold) earlier USING (product_category, material_id, year)
GROUP BY product_category, year
HAVING count(later.r) > 0 AND count(earlier.r) > 0
