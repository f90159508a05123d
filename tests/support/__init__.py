"""Builders of test input, and plain one-row-at-a-time versions of the jobs to compare with."""

import pytest

pytest.register_assert_rewrite("tests.support.tables")
