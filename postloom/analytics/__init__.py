"""Job market and data collection health reports."""
