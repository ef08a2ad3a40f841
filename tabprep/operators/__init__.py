"""DataFrame operators: profiling, inference, cleaning, encoding, features, models."""
