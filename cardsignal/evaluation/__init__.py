"""Model and data evaluation: metrics, training curves, feature importances, drift and audits."""
