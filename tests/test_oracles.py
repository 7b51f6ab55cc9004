"""Jobs with a closed-form result are compared row for row with their expected-result SQL."""

import os

import pytest

from hingeline.plans import  points

from helpers import  spark_rows


def test_apply_label_fixes_twice_is_unchanged(spark, small_root):
    import tempfile

    from hingeline.plans.fixes import corrected_points, upsert_corrected

    d = tempfile.mkdtemp(prefix="run-")
    first, cols = spark_rows(upsert_corrected(spark, corrected_points(spark, small_root), d))
    second, _ = spark_rows(upsert_corrected(spark, corrected_points(spark, small_root), d).select(*cols))
    assert first == second
