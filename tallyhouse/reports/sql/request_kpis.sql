-- uses: requested_lines
SELECT
    request_id,
    count(*) AS line_count,
    sum(amount) AS revenue,
    sum(profit) AS profit,
    sum(discount_amount) AS discount_amount,
    count(DISTINCT sales_id) AS document_count,
    coalesce(sum(profit) / nullif(sum(amount), 0) * 100, 0) AS margin_pct,
    avg(shipping_days) AS avg_shipping_days
FROM requested_lines
GROUP BY request_id
