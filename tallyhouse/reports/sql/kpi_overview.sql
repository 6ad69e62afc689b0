-- uses: selected_lines
SELECT
    coalesce(sum(amount), 0) AS revenue,
    coalesce(sum(profit), 0) AS profit,
    coalesce(sum(discount_amount), 0) AS discount_amount,
    count(DISTINCT sales_id) AS document_count,
    coalesce(sum(profit) / nullif(sum(amount), 0) * 100, 0) AS margin_pct,
    avg(shipping_days) AS avg_shipping_days
FROM selected_lines
