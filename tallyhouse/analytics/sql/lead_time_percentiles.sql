-- uses: clean_lines
SELECT
    plant, shipping_mode, year, n AS line_count,
    sorted_days[(n * 50 + 99) // 100] AS p50_days,
    sorted_days[(n * 90 + 99) // 100] AS p90_days,
    sorted_days[(n * 99 + 99) // 100] AS p99_days,
    sorted_days[n] AS max_days,
    backdated_lines
FROM (
    SELECT
        plant, shipping_condition AS shipping_mode, year(order_date)::INT AS year, count(*) AS n,
        list_sort(list(shipping_days)) AS sorted_days,
        count(*) FILTER (requested_delivery_date < order_date) AS backdated_lines
    FROM clean_lines
    WHERE plant IS NOT NULL AND shipping_condition IS NOT NULL AND shipping_days IS NOT NULL
    GROUP BY ALL
)
