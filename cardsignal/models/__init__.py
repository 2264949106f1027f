"""Cross-validated MLlib models trained on the feature matrix, and their ridge stacking ensemble."""
