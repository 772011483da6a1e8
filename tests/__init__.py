"""Test suite for the library. Enables pytest assertion rewriting for the shared helpers."""

import pytest

pytest.register_assert_rewrite("tests.support")
