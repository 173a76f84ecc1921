"""Test suite for foresift."""
