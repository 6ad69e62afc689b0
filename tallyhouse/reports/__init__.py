"""Sales reports built on the sales view: filters, KPIs, breakdowns, trends and detail listings."""
