"""Walk-forward least squares, lasso, ridge and elastic net.

The backtest has eleven windows with 254 candidate fits each. The cross-products of
(1, predictors, target) are sufficient statistics for all of them, so Spark aggregates those once
per year. Each window's scaler, regularisation path and validation error are then derived from a
few small matrices, whereas one MLlib fit per candidate would scan the panel 2,794 times.
"""
