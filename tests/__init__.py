"""Tests for the tallyhouse package."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
