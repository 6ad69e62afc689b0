-- uses: differing_lines
SELECT
    sales_document,
    sales_document_item,
    CASE WHEN earlier.n IS NULL THEN 'added' WHEN later.n IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    coalesce(earlier.n, 0) AS old_rows,
    coalesce(later.n, 0) AS new_rows,
    earlier.revenue AS old_revenue,
    later.revenue AS new_revenue
FROM (SELECT DISTINCT sales_document, sales_document_item FROM differing_lines)
LEFT JOIN (
    SELECT sales_document, sales_document_item, count(*) AS n, sum(amount) AS revenue FROM clean_lines GROUP BY ALL
) earlier USING (sales_document, sales_document_item)
LEFT JOIN (
    SELECT sales_document, sales_document_item, count(*) AS n, sum(amount) AS revenue
    FROM merged_clean_lines
    GROUP BY ALL
) later USING (sales_document, sales_document_item)
