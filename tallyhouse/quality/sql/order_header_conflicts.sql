-- uses: valid_orders
SELECT sales_document, field_name, min(value) AS least_value, max(value) AS greatest_value
FROM valid_orders
UNPIVOT (
    value FOR field_name IN (
        document_type, company_code, sales_organization, distribution_channel, sold_to_customer,
        payment_terms, incoterms
    )
)
GROUP BY sales_document, field_name
HAVING count(DISTINCT value) > 1
