"""Tests for the corpus operators. All texts, chat turns and identifiers are synthetic."""
