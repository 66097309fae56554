"""Check each query against the DuckDB reference SQL of the same name, on typical, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from moodlake.registry import all_queries
from tests.comparing import assert_matches_sql
from tests.odd_tables import write_empty_tables

QUERIES = all_queries()

# These have no SQL equivalent. The approximation and ML tests check their error and accuracy instead.
QUERIES_WITHOUT_SQL = {
    *(
        "approx_like_quantiles",
        "approx_video_audience",
        "approx_rolling_audience",
        "review_sample",
    ),
    *("learn_emotion_classifier", "learn_review_sentiment", "learn_like_forecast"),
    *("cluster_video_moods", "discover_comment_themes"),
}
NEEDS_PRETRAINED_MODEL = {"silver_transformer_load"}

# Surrogate keys that come from the input and are therefore deterministic.
GIVEN_KEYS = {("dim_video_merge", "previous_sk")}

# The edge-case tables are read with deliberately unusual session settings and automatic broadcast joins disabled.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def kind(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(kind, sample_tables, odd_tables, tmp_path_factory):
    if kind == "empty":
        return write_empty_tables(tmp_path_factory.mktemp("empty"))
    return odd_tables if kind == "odd" else sample_tables("sf0.001")


@pytest.fixture(scope="module")
def results(request, spark, kind, data_dir):
    """Yield a future per selected query. They run concurrently because each leaves most cores idle on small tables."""
    session = spark.newSession()
    for setting in NON_DEFAULT_SPARK_CONF.items() if kind == "odd" else ():
        session.conf.set(*setting)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_result"
    }

    def run_query(name):
        return QUERIES[name](session, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_query, name) for name in QUERIES if name in selected
        }


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in NEEDS_PRETRAINED_MODEL]
)
def test_result(name, results, kind, data_dir):
    result = results[name].result()
    if name in QUERIES_WITHOUT_SQL:
        assert (result.num_rows == 0) == (kind == "empty")
        return
    statements = vars(
        import_module(QUERIES[name].__module__.replace(".queries", ".sql"))
    )
    if name.upper() in statements:
        assert_matches_sql(result, statements[name.upper()], data_dir)
    else:
        generated_keys = [
            column
            for column in result.column_names
            if column.endswith("_sk") and (name, column) not in GIVEN_KEYS
        ]
        assert_matches_sql(
            result.drop_columns(generated_keys),
            statements[f"{name.upper()}_WITHOUT_KEYS"],
            data_dir,
        )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
