"""Tests for the text preprocessing operators. All texts generated here are synthetic."""
