"""Generic ``DataFrame -> DataFrame`` steps: cleaning, lookups, imputation, profiling, checks."""
