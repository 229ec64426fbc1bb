"""Tests for the tallyhouse library."""

import pytest

pytest.register_assert_rewrite("tests.support")
