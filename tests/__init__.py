"""Tests for the feedmart library."""
