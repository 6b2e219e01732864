"""Array routines that the operators run inside their tasks, each on a slice of about a megabyte of text."""
