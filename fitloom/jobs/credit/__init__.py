"""Credit card default jobs: profiling, sampling and kernel classifiers."""
