"""Tests for ``tallyhouse.streaming``."""
