"""Tests for ``tallyhouse.operators``."""
