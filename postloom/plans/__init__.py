"""Idempotent jobs that read from input directories and write to output directories."""
