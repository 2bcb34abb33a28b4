"""Every library job whose result SQL can state gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from oracle import assert_matches, duck
from quire.plans import corpus


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


def test_word_count_matches_sql(spark, sf_small, con):
    assert_matches(corpus.word_count_table(spark, sf_small), con, corpus.WORD_COUNT_SQL)


def test_word_count_merge_equals_full_count(spark, sf_small, con):
    assert_matches(corpus.word_count_merge(spark, sf_small), con, corpus.WORD_COUNT_SQL)
