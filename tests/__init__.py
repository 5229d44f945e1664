"""Tests for the marketsift library."""

import pytest

pytest.register_assert_rewrite("tests.support")
