"""Tests for ``tallyhouse.warehouse``."""
