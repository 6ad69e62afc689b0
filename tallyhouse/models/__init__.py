"""Models trained on the sales history. Predictive models take a ``cutoff`` date and train only on earlier data."""
