"""Tests for ``tallyhouse.plans``."""
