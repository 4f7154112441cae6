"""Rollbook: load dirty university record sheets into clean, constrained tables on Spark."""
