"""Tests for ``tallyhouse.functions``."""
