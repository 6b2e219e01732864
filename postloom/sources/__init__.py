"""Readers that load landed responses, collector files and stored tables as DataFrames."""
