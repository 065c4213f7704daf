"""Exact and sketch-based reports on verdicts, document quality and auditor workload."""
