SELECT
    sales_document, sales_document_item, entered_at, scheduled_at, cancelled_at, first_due_date, last_due_date,
    (last_due_date - first_due_date)::INT AS slip_days, coalesce(reschedules, 0) AS reschedule_count
FROM (
    SELECT
        sales_document, sales_document_item,
        first(changed_at ORDER BY changed_at NULLS FIRST) FILTER (change_type IS DISTINCT FROM 'D') AS entered_at,
        last(CASE change_type WHEN 'D' THEN changed_at END ORDER BY changed_at NULLS FIRST, change_id) AS cancelled_at
    FROM (FROM erp_orders UNION ALL BY NAME FROM erp_order_changes)
    WHERE sales_document IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT
        sales_document, sales_document_item,
        first(changed_at ORDER BY place) AS scheduled_at,
        first(due ORDER BY place) AS first_due_date,
        last(due ORDER BY place) AS last_due_date,
        count(*) FILTER (due <> due_before) AS reschedules
    FROM (
        SELECT *, row_number() OVER line AS place, lag(due) OVER line AS due_before
        FROM (
            SELECT sales_document, sales_document_item, changed_at, change_id, min(read_date(due_text)) AS due
            FROM (
                SELECT *, requested_delivery_date AS due_text
                FROM (FROM erp_fulfillment UNION ALL BY NAME FROM erp_fulfillment_changes WHERE change_type <> 'D')
            )
            GROUP BY ALL
        )
        WHERE due IS NOT NULL
        WINDOW line AS (PARTITION BY sales_document, sales_document_item ORDER BY changed_at NULLS FIRST, change_id)
    )
    GROUP BY ALL
) USING (sales_document, sales_document_item)
