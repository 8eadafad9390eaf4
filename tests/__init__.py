"""Tests for the churnhouse package."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
