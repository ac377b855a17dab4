"""Training, scoring and explaining tree models."""
