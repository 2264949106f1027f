"""Per-card features from the purchase log, and the feature matrix that joins them to cards."""
