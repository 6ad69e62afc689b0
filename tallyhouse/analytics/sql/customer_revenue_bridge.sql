-- uses: clean_lines
WITH sold AS (
    SELECT
        sold_to_customer, year(order_date)::INT AS year, sum(amount) AS r,
        year = min(year) OVER (PARTITION BY sold_to_customer) AS is_first
    FROM clean_lines
    WHERE sold_to_customer IS NOT NULL
    GROUP BY sold_to_customer, year
)
SELECT
    year,
    sum(earlier.r) AS prior_revenue,
    coalesce(sum(later.r) FILTER (later.is_first), 0) AS new_revenue,
    coalesce(sum(later.r) FILTER (NOT later.is_first AND earlier.r IS NULL), 0) AS returning_revenue,
    coalesce(sum(later.r - earlier.r) FILTER (later.r > earlier.r), 0) AS growth,
    coalesce(sum(earlier.r - later.r) FILTER (later.r < earlier.r), 0) AS decline,
    coalesce(sum(earlier.r) FILTER (later.r IS NULL), 0) AS lost_revenue,
    sum(later.r) AS revenue,
    coalesce(sum(later.r) FILTER (earlier.r IS NOT NULL), 0) / nullif(sum(earlier.r), 0) AS net_retention
FROM sold later
FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM sold) earlier USING (sold_to_customer, year)
GROUP BY year
HAVING count(later.r) > 0 AND count(earlier.r) > 0
