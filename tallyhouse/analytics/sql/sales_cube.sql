-- uses: clean_lines
SELECT
    grouping(year, product_category, customer_segment, distribution_channel)::INT AS grouping_mask,
    year, product_category, customer_segment, distribution_channel,
    count(*) AS line_count, count(DISTINCT sales_document) AS document_count,
    sum(amount) AS revenue, sum(profit) AS profit,
    sum(order_quantity) AS quantity, sum(discount_amount) AS discount_amount
FROM (SELECT *, year(order_date)::INT AS year FROM clean_lines)
GROUP BY CUBE (year, product_category, customer_segment, distribution_channel)
HAVING count(*) > 0
