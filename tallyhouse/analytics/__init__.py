"""Analytics on cleaned order lines beyond the standard reports: summaries, trends, customers, products, deliveries."""
