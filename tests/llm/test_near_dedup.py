import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from moodlake.llm.chosen_path import Forest
from moodlake.llm.components import label_components
from moodlake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from moodlake.llm.workspace import Workspace
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, edited, generate_prose


def get_component_ids(spark, texts, forest=Forest()):
    found = find_near_duplicates(make_documents_df(spark, texts), forest=forest)
    return [row.component_id for row in found.orderBy("doc_id").collect()]


def first_words(text, count):
    return " ".join(text.split(" ")[:count])


@pytest.fixture
def rows_compared(spark, monkeypatch):
    """How many rows each pass deals out to the tasks that compare sketches."""
    frames, counts = type(spark.range(0)), []
    map_in_arrow = frames.mapInArrow

    def counted_map(rows, function, schema):
        if function.__name__ == "_compare":
            counts.append(rows.count())
        return map_in_arrow(rows, function, schema)

    monkeypatch.setattr(frames, "mapInArrow", counted_map)
    return counts


def test_pairs_exactly_at_the_threshold_are_linked_and_those_just_below_are_not(spark):
    whole = [generate_prose(seed, 104) for seed in range(600)]
    parts = [
        first_words(text, 79 if seed < 500 else 78) for seed, text in enumerate(whole)
    ]
    assert get_component_ids(spark, whole + parts)[600:] == [
        *range(500),
        *range(1100, 1200),
    ]


def test_links_are_followed_through_a_chain(spark):
    sequence = generate_prose(1, 700).split(" ")
    assert set(
        get_component_ids(
            spark,
            [" ".join(sequence[start : start + 100]) for start in range(0, 600, 10)],
        )
    ) == {0}


def test_short_and_empty_texts(spark):
    texts = [
        "a b c",
        "A\nB  C ",
        "a b c d",
        "É",
        "é",
        None,
        "",
        " ",
        "x x x x x",
        "x x x x x x x",
    ]
    assert get_component_ids(spark, texts) == [0, 0, 2, 3, 4, 5, 6, 7, 8, 8]


@pytest.mark.parametrize("node_limit", [512, 24])
def test_a_large_group_with_a_fringe_of_near_misses(
    spark, without_broadcast, node_limit
):
    chance = random.Random(0)
    texts = [
        edited(
            generate_prose(1, 120),
            chance.sample(range(120), chance.randint(1, 5)),
            copy,
        )
        for copy in range(240)
    ]
    texts += [
        f"{generate_prose(2, 40)} {generate_prose(seed // 2, 40)} end{seed}"
        for seed in range(100, 220)
    ]
    expected = [min(group) for group in brute_force.find_near_duplicate_groups(texts)]
    assert get_component_ids(spark, texts, Forest(node_limit=node_limit)) == expected


@pytest.mark.parametrize("node_limit", [16, 4])
def test_links_at_the_threshold_are_found_in_a_family_that_branching_does_not_thin_out(
    spark, node_limit
):
    # Made-up variants of a text of 140 shingles. Four edits far apart leave 120 of 160 shared, and one more word
    # makes that a near miss. The close copies crowd the nodes, but only the text itself links with a variant.
    text = generate_prose(1, 144)
    edits = random.Random(0).sample(list(combinations(range(4, 140, 5), 4)), 800)
    variants = [edited(text, places, copy) for copy, places in enumerate(edits)]
    near_misses = [f"{variant} more" for variant in variants[400:]]
    close = [f"{text} end{copy}" for copy in range(200)]
    found = get_component_ids(
        spark,
        [text, *variants[:400], *near_misses, *close],
        Forest(node_limit=node_limit),
    )
    assert found[1:401].count(0) >= 398
    assert found[401:] == [*range(401, 801), *[0] * 200]


def test_a_large_group_of_near_copies_is_merged_without_being_multiplied_down_the_trees(
    spark, monkeypatch
):
    branch, rows_made = Forest.branch, []

    def counted_branch(*arguments):
        members = branch(*arguments)
        rows_made.append(members.count())
        return members

    monkeypatch.setattr(Forest, "branch", counted_branch)
    # Made-up variants of one text. Many pairs of them are no links, so the first pivots leave some out.
    text = generate_prose(1, 150)
    chance = random.Random(0)
    texts = [
        text,
        *(
            edited(text, chance.sample(range(150), chance.randint(1, 3)), copy)
            for copy in range(800)
        ),
    ]
    assert get_component_ids(spark, texts, Forest(node_limit=32)) == [0] * len(texts)
    planted, *deeper = rows_made
    assert sum(deeper) < planted / 10


def test_a_large_group_and_its_near_misses_are_not_compared_anew_in_every_tree(
    spark, rows_compared
):
    # Made-up variants of one text. Those with many edits share its nodes but are linked with nothing.
    text = generate_prose(1, 120)
    chance = random.Random(0)
    texts = [
        text,
        *(
            edited(text, chance.sample(range(120), chance.randint(1, 5)), copy)
            for copy in range(1000)
        ),
    ]
    assert get_component_ids(spark, texts) == [
        min(group) for group in brute_force.find_near_duplicate_groups(texts)
    ]
    assert 0 < sum(rows_compared[1:]) < 6 * len(texts)


def test_a_near_miss_that_is_ruled_out_does_not_make_its_nodes_be_compared_again(
    spark, rows_compared
):
    text = generate_prose(1, 120)
    texts = [
        *(f"{text} end{copy}" for copy in range(50)),
        edited(text, range(10, 110, 20)),
    ]
    assert get_component_ids(spark, texts) == [*[0] * 50, 50]
    assert len(rows_compared) == 1


def test_links_are_found_among_long_near_misses_that_look_as_promising(
    spark, configure, without_broadcast
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    # Made-up texts, too long for sketches to tell a link from a near miss. Only the first is linked with any other.
    text = " ".join(f"word{place}" for place in range(24_004))
    tails = [
        " ".join(f"tail{copy}_{place}" for place in range(8_000 + copy % 2))
        for copy in range(16)
    ]
    found = get_component_ids(
        spark,
        [text, *(f"{text} {tail}" for tail in tails)],
        Forest(depth=2, node_limit=2),
    )
    assert found == [0 if number % 2 else number for number in range(17)]


@pytest.mark.parametrize("depth", [1, 3, 4])
def test_texts_that_share_only_a_passage_descend_to_the_last_level_and_keep_their_links(
    spark, depth
):
    texts = [
        f"{generate_prose(2, 60)} {generate_prose(seed // 2, 30)} end{seed}"
        for seed in range(100, 220)
    ]
    assert get_component_ids(spark, texts, Forest(depth=depth, node_limit=4)) == [
        number // 2 * 2 for number in range(120)
    ]


def test_one_row_of_each_group_stays(spark):
    text = generate_prose(1, 100)
    rows = [
        (None, text),
        (4, edited(text, [3])),
        (4, edited(text, [3])),
        (9, text),
        (1, None),
        (2, None),
    ]
    kept = drop_near_duplicates(make_df(spark, rows, "doc_id long, text string"))
    assert collect_sorted_rows(kept) == [(1, None), (2, None), (4, edited(text, [3]))]


def test_more_recall_or_depth_takes_more_trees():
    assert Forest(recall=0.9).trees < Forest().trees < Forest(depth=30).trees
    assert Forest(percent=100).trees == 1


@pytest.mark.parametrize("shard_links", [200_000, 40])
def test_components_do_not_depend_on_the_shards(spark, shard_links):
    chance = random.Random(0)
    path = chance.sample(range(1000, 1200), 200)
    hub = [(-(2**63), leaf) for leaf in range(2000, 2200)]
    pairs = [
        *zip(path, path[1:]),
        *hub,
        *(tuple(chance.sample(range(400), 2)) for _ in range(150)),
    ]
    expected = {}
    for pair in pairs:
        joined = frozenset().union(*(expected.get(node, {node}) for node in pair))
        expected.update(dict.fromkeys(joined, joined))

    with Workspace(spark) as work:
        labels = label_components(
            make_df(spark, pairs, "source long, target long"), work, shard_links
        )
        found = labels.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in found) == sorted(
        map(sorted, set(expected.values()))
    )
    assert all(component in nodes for component, nodes in found)
