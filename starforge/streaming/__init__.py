"""Incremental loaders and running reports over arrival files as they land."""
