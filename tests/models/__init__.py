"""Tests for ``tallyhouse.models``."""
