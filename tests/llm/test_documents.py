from moodlake.llm.documents import row_key, join_documents_by_key
from moodlake.llm.workspace import store
from tests.building import make_df
from tests.comparing import get_query_plan, collect_sorted_rows


def test_join_by_row_key_returns_distinct_rows_with_one_shuffle_per_side(
    spark, without_broadcast
):
    rows = [(None, None, None), (1, None, "a"), (1, "a", None), (1, "a", None)]
    docs = make_df(spark, rows, "doc_id int, text string, source string")
    joined_df = join_documents_by_key(
        docs, store(docs.select(row_key(docs)).distinct())
    ).select("row.*")
    assert get_query_plan(joined_df).count("Exchange") == 2
    assert collect_sorted_rows(joined_df) == rows[:3]
