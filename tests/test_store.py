"""Versions of stored tables."""

import pytest

from menuscope.plans import listings
from menuscope.sources import store


def test_a_new_version_leaves_earlier_results_readable(spark, small_dir, medium_dir):
    small, medium = listings.clean_listings(spark, small_dir), listings.clean_listings(spark, medium_dir)
    assert small.count() < medium.count()
    assert store.read_stored_table(spark, "clean_listings").count() == medium.count()


def test_a_failed_write_changes_nothing(spark):
    store.write_table(spark.range(3), spark, "numbers")
    with pytest.raises(Exception, match="broken on purpose"):
        store.write_table(spark.range(3).selectExpr("raise_error('broken on purpose') AS id"), spark, "numbers")
    assert store.read_stored_table(spark, "numbers").count() == 3
    with pytest.raises(FileNotFoundError):
        store.read_stored_table(spark, "never written")
