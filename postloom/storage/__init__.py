"""Storage for job results. Output folders are written incrementally and never truncated."""
