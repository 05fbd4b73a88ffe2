"""Check that queries with a reference SQL implementation match its results exactly."""

import random

import pytest

from fare_ledger.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, random_text, make_df
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    queries.archived_pages,
    queries.benchmark_contamination,
    queries.filter_interactions,
    queries.infilling_examples,
    queries.near_duplicate_groups,
    queries.url_verdicts,
]


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory):
    """Write synthetic tables with null IDs, duplicate IDs, rows and texts, and edge-case texts."""
    words = random_text(random.Random(0), 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words[:count]) for count in (3, 34, 44, 60)),
        "ONE, two",
    ]
    urls = [
        None,
        "no scheme",
        "http://A.Example.org/es/x?q",
        "ftp://b.com/fr/#top",
        "x://org",
    ]
    rows = [
        *enumerate(texts * 2),
        (0, texts[0]),
        (0, texts[-2]),
        (None, texts[-2]),
        (None, "own"),
    ]
    pages = [
        (page_id, urls[n % len(urls)], html) for n, (page_id, html) in enumerate(rows)
    ]
    items = [
        (10, "One"),
        (9, " ".join(words[30:50])),
        (10, words[0]),
        (None, "two"),
        (1, None),
    ]
    labels = [(0, 1, 0), (0, 1, 1), (10, 1, None), (21, 1, 1), (None, 1, 1), (99, 1, 1)]
    tables = {
        "documents": make_docs_df(spark, rows).selectExpr(
            "*", "string(doc_id % 3) AS source"
        ),
        "labels": make_df(spark, "doc_id bigint, quality int, toxic int", labels),
        "pages": make_df(spark, "page_id bigint, url string, html string", pages),
        "benchmark": make_df(spark, "item_id bigint, text string", items),
    }
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), query, data_dir)
