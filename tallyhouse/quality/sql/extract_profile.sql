-- uses: extract_cells
SELECT
    extract_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(cleaned) AS missing_count,
    count(*) FILTER (strip_spaces(raw) <> raw) AS padded_count,
    count(cleaned) FILTER (
        column_name IN ('order_date', 'requested_delivery_date') AND read_date(raw) IS NULL
        OR column_name IN ('order_quantity', 'net_unit_price', 'discount_pct') AND read_number(raw) IS NULL
    ) AS unreadable_count,
    count(DISTINCT cleaned) AS distinct_count,
    first(cleaned ORDER BY frequency DESC, cleaned) AS top_value,
    max(frequency) AS top_count
FROM (
    SELECT
        *,
        clean_text(raw) AS cleaned,
        count(cleaned) OVER (PARTITION BY extract_name, column_name, cleaned) AS frequency
    FROM extract_cells
    WHERE column_name NOT IN ('sales_document', 'sales_document_item')
)
GROUP BY extract_name, column_name
