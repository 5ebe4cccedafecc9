"""Jobs that evaluate logged scores from external classifiers, per model."""
