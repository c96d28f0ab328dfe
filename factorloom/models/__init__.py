"""Return-forecasting models. Both model families are fitted from sums aggregated by Spark."""
