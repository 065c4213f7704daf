"""Skew-safe joins, window functions, quantiles and connected components."""
