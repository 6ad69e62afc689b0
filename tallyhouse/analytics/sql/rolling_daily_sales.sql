-- uses: clean_lines
SELECT
    d.sales_organization,
    full_date,
    coalesce(sum(amount) FILTER (order_date = full_date), 0) AS revenue,
    coalesce(sum(amount) FILTER (order_date > full_date - 7), 0) AS revenue_7d,
    coalesce(sum(amount), 0) AS revenue_28d,
    count(DISTINCT sold_to_customer) AS customers_28d
FROM (
    SELECT
        sales_organization,
        unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM clean_lines
    WHERE sales_organization IS NOT NULL
    GROUP BY sales_organization
) d
LEFT JOIN clean_lines l
    ON l.sales_organization = d.sales_organization AND order_date BETWEEN full_date - 27 AND full_date
GROUP BY ALL
