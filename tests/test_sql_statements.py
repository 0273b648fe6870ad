"""Check that each named query with a reference SQL statement returns the same rows as the SQL."""

import re

import pytest

from loanlake.catalog import discover_queries
from loanlake.sqlspec import has_statement, build_statement
from tests.support import assert_matches_statement

QUERIES = {
    name: query for name, query in discover_queries().items() if has_statement(name)
}

_OTHER_TABLES_PATTERN = re.compile(
    r"\b(feed_lines|pool_lines|terms_files|landed_files|events)\b"
)
RECORDS_ONLY_QUERIES = [
    name for name in QUERIES if not _OTHER_TABLES_PATTERN.search(build_statement(name))
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_data(spark, data_dir, name):
    assert_matches_statement(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", RECORDS_ONLY_QUERIES)
def test_query_matches_sql_on_dirty_records(spark, rough_capture, name):
    assert_matches_statement(QUERIES[name](spark, rough_capture), name, rough_capture)
