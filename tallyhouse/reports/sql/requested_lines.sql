-- uses: sales_view
SELECT r.*, v.*
FROM report_requests r, sales_view v
WHERE (coalesce(len(selected_years), 0) = 0 OR list_contains(selected_years, year))
    AND (coalesce(len(selected_categories), 0) = 0 OR list_contains(selected_categories, product_category))
    AND (coalesce(len(selected_segments), 0) = 0 OR list_contains(selected_segments, customer_segment))
    AND (coalesce(len(selected_channels), 0) = 0 OR list_contains(selected_channels, distribution_channel))
