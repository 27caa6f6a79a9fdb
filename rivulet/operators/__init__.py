"""Reusable DataFrame operators: relational helpers, profiling, quality gates,
ordered running sums and evaluation metrics."""
