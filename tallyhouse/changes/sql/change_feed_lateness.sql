SELECT
    changed_at::DATE AS change_date,
    count(*) AS change_count,
    sum(copies - 1)::BIGINT AS repeat_count,
    count(*) FILTER (delay > 3600) AS late_count,
    count(*) FILTER (EXISTS (
        FROM erp_order_changes other
        WHERE other.sales_document = c.sales_document AND other.sales_document_item = c.sales_document_item
            AND other.changed_at > c.changed_at AND other.received_at < c.received_at
    )) AS overtaken_count,
    max(delay) AS max_delay_seconds
FROM (
    SELECT *, date_diff('microsecond', changed_at, received_at) / 1e6 AS delay, count(*) AS copies
    FROM erp_order_changes
    GROUP BY ALL
) c
GROUP BY change_date
