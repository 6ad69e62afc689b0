-- uses: clean_lines
SELECT *, row_number() OVER account AS order_no, sum(revenue) OVER account AS ytd_revenue
FROM (
    SELECT sold_to_customer, order_date, sales_document, sum(amount) AS revenue
    FROM clean_lines
    WHERE sold_to_customer IS NOT NULL
    GROUP BY ALL
)
WINDOW account AS (PARTITION BY sold_to_customer, year(order_date) ORDER BY order_date, sales_document)
