-- uses: clean_lines
SELECT
    (SELECT count(*) FROM erp_orders) AS order_rows,
    joined_rows,
    joined_rows - complete_rows AS incomplete_rows,
    complete_rows - valid_rows AS out_of_range_rows,
    valid_rows - clean_rows AS duplicate_rows,
    kept.*
FROM (
    SELECT
        count(*) AS joined_rows,
        count(*) FILTER (is_complete) AS complete_rows,
        count(*) FILTER (is_complete AND order_quantity > 0 AND net_unit_price >= 0 AND discount_pct BETWEEN 0 AND 1)
            AS valid_rows
    FROM (
        SELECT *, sales_document IS NOT NULL AND order_date IS NOT NULL
            AND order_quantity IS NOT NULL AND net_unit_price IS NOT NULL AS is_complete
        FROM typed_lines
    )
), (
    SELECT
        count(*) AS clean_rows,
        count(*) FILTER (is_hidden) AS hidden_rows,
        coalesce(sum(amount), 0) AS revenue,
        coalesce(sum(amount) FILTER (is_hidden), 0) AS hidden_revenue
    FROM (
        SELECT amount, product_category IS NULL OR customer_segment IS NULL OR distribution_channel IS NULL AS is_hidden
        FROM clean_lines
    )
) kept
