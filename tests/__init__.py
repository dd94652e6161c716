"""Test suite for candlemill."""

import pytest

pytest.register_assert_rewrite("tests.support", "tests.agreement")
