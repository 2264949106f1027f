"""Card loyalty analytics on Spark: feature engineering, model training and stacking."""

__version__ = "0.1.0"
