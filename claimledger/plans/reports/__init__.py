"""Reports on the verdicts of the strict profile."""
