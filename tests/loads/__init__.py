"""Tests for ``tallyhouse.loads``."""
