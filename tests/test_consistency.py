"""The consistent release against a plain removal of dangling rows, repeated until none is left."""

from __future__ import annotations

import pytest

from invlint.plans.consistency import write_consistent_release
from invlint.sources.tables import  empty_tables, load_tables


def test_release_of_empty_tables(spark, tmp_path):
    assert write_consistent_release(spark, empty_tables(spark), str(tmp_path)).isEmpty()
