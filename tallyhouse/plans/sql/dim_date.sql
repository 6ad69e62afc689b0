-- uses: clean_lines
SELECT DISTINCT
    date_key,
    order_date AS full_date,
    year(order_date)::INT AS year,
    quarter(order_date)::INT AS quarter,
    month(order_date)::INT AS month,
    monthname(order_date) AS month_name,
    day(order_date)::INT AS day,
    dayname(order_date) AS day_name,
    weekofyear(order_date)::INT AS week_of_year
FROM clean_lines
