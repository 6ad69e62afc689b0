-- uses: clean_lines
SELECT
    sales_document,
    min(order_date) AS order_date,
    count(*) AS line_count,
    count(DISTINCT material_id) AS material_count,
    count(DISTINCT plant) AS plant_count,
    sum(gross_amount) AS gross_amount,
    sum(discount_amount) AS discount_amount,
    sum(amount) AS revenue,
    sum(profit) AS profit,
    max(requested_delivery_date) AS last_delivery_date,
    bool_and(requested_delivery_date IS NOT NULL) AS fully_scheduled
FROM clean_lines
GROUP BY sales_document
