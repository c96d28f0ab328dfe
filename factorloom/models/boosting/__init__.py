"""Squared-error gradient-boosted trees, fitted from histograms aggregated across partitions.

MLlib's `GBTRegressor` lacks missing-value support, leaf regularisation and early-stopping patience,
and it scans the data for every level of every tree of every model. Stability selection alone needs
a hundred models of more than a hundred trees each. Here all models in a job share each scan.
"""
