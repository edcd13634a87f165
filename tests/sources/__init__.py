"""Tests for ``tallyhouse.sources``."""
