-- uses: requested_lines
SELECT
    request_id, ceil(row_no / 200)::BIGINT AS page_no, min(row_no) AS first_row_no, max(row_no) AS last_row_no,
    min_by(full_date, row_no) AS first_order_date, min_by(sales_id, row_no) AS first_sales_id,
    min_by(sales_document_item, row_no) AS first_item, count(*) AS line_count, sum(amount) AS revenue
FROM (
    SELECT *, rank() OVER (PARTITION BY request_id ORDER BY full_date, sales_id, sales_document_item) AS row_no
    FROM requested_lines
)
GROUP BY ALL
