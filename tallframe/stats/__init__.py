"""Column summary statistics, correlation and goodness-of-fit tests."""
