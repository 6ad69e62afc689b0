-- uses: differing_lines
SELECT
    year(order_date)::INT AS year,
    month(order_date)::INT AS month,
    count(*) FILTER (side = 'old') AS old_lines,
    count(*) FILTER (side = 'new') AS new_lines,
    coalesce(sum(amount) FILTER (side = 'old'), 0) AS old_revenue,
    coalesce(sum(amount) FILTER (side = 'new'), 0) AS new_revenue,
    coalesce(sum(profit) FILTER (side = 'old'), 0) AS old_profit,
    coalesce(sum(profit) FILTER (side = 'new'), 0) AS new_profit,
    bool_or(side = 'differing') AS restated
FROM (
    SELECT 'old' AS side, * FROM clean_lines
    UNION ALL SELECT 'new', * FROM merged_clean_lines
    UNION ALL SELECT 'differing', * FROM differing_lines
)
GROUP BY ALL
