"""Models trained on the status log to predict task slips and completion dates."""
