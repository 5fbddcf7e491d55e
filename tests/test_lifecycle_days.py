"""Lifecycle jobs against a computation day by day, also on rows with NULLs, repeats and repeated keys."""

import os

import pytest

from ledgerlens.plans import batch
from platform_days import assert_days_match


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_days_of_every_platform(spark, folder):
    assert_days_match(spark, f"{os.environ['TEST_DATA_DIR']}/{folder}", batch)
