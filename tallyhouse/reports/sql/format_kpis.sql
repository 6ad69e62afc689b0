-- uses: selected_lines
UNPIVOT (
    SELECT
        format('{:,.2f}', revenue) AS "Revenue",
        format('{:,.2f}', profit) AS "Profit",
        format('{:,.1f}%', coalesce(profit / nullif(revenue, 0) * 100, 0)) AS "Margin %",
        format('{:,}', documents) AS "Count",
        format('{:,.2f}', discounts) AS "Discount Amount",
        coalesce(format('{:,.1f}', mean_days), 'nan') AS "Avg Shipping Days"
    FROM (
        SELECT
            coalesce(sum(amount::DECIMAL(28, 6)), 0)::DOUBLE AS revenue,
            coalesce(sum(profit::DECIMAL(28, 6)), 0)::DOUBLE AS profit,
            coalesce(sum(discount_amount::DECIMAL(28, 6)), 0)::DOUBLE AS discounts,
            count(DISTINCT sales_id) AS documents,
            avg(shipping_days) AS mean_days
        FROM selected_lines
    )
) ON COLUMNS(*) INTO NAME kpi_label VALUE kpi_text
