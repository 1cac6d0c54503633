"""DataFrame operators: release diff and labels, sampling, set operations,
feature blocks, fitted columns, spatial joins, profiles, metrics and models."""
