"""Composite jobs: parameterised report runs, printed reports and nightly close."""
