"""Tests for the knotwork library."""
