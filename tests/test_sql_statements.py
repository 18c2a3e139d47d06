"""Jobs with a DuckDB statement of their result, compared on the test tables."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same
from wordloom.plans import line_queries, web_queries

CASES = sorted(
    [(name[: -len("_SQL")].lower(), mod) for mod in (line_queries, web_queries) for name in dir(mod)
     if name.endswith("_SQL") and not name.startswith("_")],
)

@pytest.mark.parametrize("name,module", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables_mid, name, module):
    df = getattr(module, name)(spark, tables_mid)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(df, sql, tables_mid)


@pytest.mark.parametrize("name", ["line_corpus_ingest", "line_ingest_rejects", "word_counts", "clean_text", "tf_idf"])
def test_odd_tables(spark, name):
    from conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    df = getattr(line_queries, name)(spark, odd)
    assert_same(df, getattr(line_queries, name.upper() + "_SQL"), odd)
