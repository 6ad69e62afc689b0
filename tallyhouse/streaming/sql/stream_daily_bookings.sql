-- uses: valued_changes, valid_orders
SELECT
    changed_at::DATE AS change_date, count(*) AS change_count,
    sum(booked) AS booked_revenue, sum(reversed) AS reversed_revenue
FROM (
    SELECT
        changed_at,
        coalesce(amount, 0) AS booked,
        coalesce(
            lag(booked) OVER (PARTITION BY sales_document, sales_document_item ORDER BY changed_at, change_id),
            extracted,
            0
        ) AS reversed
    FROM valued_changes
    LEFT JOIN (
        SELECT
            sales_document, sales_document_item,
            sum(order_quantity * net_unit_price * (1 - discount_pct)) AS extracted
        FROM (SELECT DISTINCT * FROM valid_orders)
        GROUP BY ALL
    ) USING (sales_document, sales_document_item)
)
GROUP BY ALL
