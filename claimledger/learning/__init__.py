"""Spark ML models trained on claims, policies and auditor decisions."""
