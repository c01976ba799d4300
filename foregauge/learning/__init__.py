"""Statistical models of forecast error, fitted from aggregates computed in Spark."""
