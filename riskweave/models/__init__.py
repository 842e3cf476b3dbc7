"""Training, scoring and versioning of logistic regression classifiers with one-hot encoded features."""
