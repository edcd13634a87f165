"""Shared column expressions that keep definitions consistent across jobs."""
