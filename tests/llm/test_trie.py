"""Tests for the conversation prefix trie. All conversations are synthetic."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from fitloom.llm import centroids, jobs
from fitloom.llm.tables import CONVERSATIONS
from fitloom.llm.trie import PrefixTrie, build_conversation_steps
from fitloom.plans.bounded import create_small_dataframe
from tests.llm import brute_force

EDGE_CASE_TURNS = [
    (None, 0, "user", "belongs to no conversation"),
    (1, None, None, None),
    (1, 5, "user", "é😀"),
    (2, 9, "user", "é😀"),
    (2, -3, "", ""),
    (3, 0, "user", "b"),
    (3, 0, "user", "a"),
    (3, 0, "user", "a"),
    (3, 0, "assistant", "z"),
    (-(2**40), 0, "a", "b:c"),
    (2**40, 0, "a:b", "c"),
    *(
        (conv_id, 0, "user", "long " * 400_000 + suffix)
        for conv_id, suffix in [(7, "x"), (8, "x"), (9, "y")]
    ),
]


def compute_subtree_sums(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = values.copy()
    for node in np.flatnonzero(parents >= 0)[::-1]:
        sums[parents[node]] += sums[node]
    return sums


def report(spark, rows, task_nodes=None) -> list:
    turns = create_small_dataframe(spark, rows, CONVERSATIONS.schema)
    conflicting_df = turns.withColumns(
        dict.fromkeys(["depth", "node", "digest", "bytes", "path", "a.b"], lit("other"))
    )
    return sorted(
        PrefixTrie(build_conversation_steps(conflicting_df), task_nodes)
        .report()
        .collect()
    )


@pytest.mark.parametrize("reach", [1, 3, 5_000])
def test_local_subtree_sums_use_logarithmic_splits_on_deep_and_wide_trees(
    monkeypatch, reach
):
    rng, calls = np.random.default_rng(reach), []
    parents = np.maximum(np.arange(4_096) - rng.integers(1, reach + 1, 4_096), -1)
    values = rng.integers(-9, 2**40, (4_096, 2))
    find_roots = centroids._tops
    monkeypatch.setattr(
        centroids, "_tops", lambda links: calls.append(1) or find_roots(links)
    )
    totals = centroids.compute_local_subtree_sums(
        parents, compute_subtree_sums(parents, np.ones(4_096, int)), values
    )
    assert (totals == compute_subtree_sums(parents, values)).all() and len(
        calls
    ) <= 2 * 13


def test_edge_case_turns_match_brute_force(spark):
    assert report(spark, EDGE_CASE_TURNS) == brute_force.build_trie_nodes(
        brute_force.group_conversations(EDGE_CASE_TURNS)
    )


def test_large_components_split_across_tasks_match_brute_force(spark):
    rng = np.random.default_rng(0)
    branching = [
        ["hello", *rng.choice(["yes", "no", "why?"], rng.integers(0, 6)).tolist()]
        for _ in range(150)
    ]
    chains = [["again"] * length + ["bye"] for length in (150, 150, 90, 20)]
    duplicates = [["hello", "thanks"]] * 100
    conversations = dict(
        zip((50_000 * rng.permutation(254)).tolist(), branching + chains + duplicates)
    )
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    assert report(spark, rows, task_nodes=40) == brute_force.build_trie_nodes(
        brute_force.group_conversations(rows)
    )


def test_empty_input_produces_no_nodes(spark):
    assert report(spark, []) == []


def test_report_matches_brute_force_on_standard_table(spark, tiny_dir):
    conversations = brute_force.group_conversations(
        pd.read_parquet(f"{tiny_dir}/conversations.parquet").itertuples(index=False)
    )
    assert sorted(
        jobs.conversation_trie(spark, tiny_dir).collect()
    ) == brute_force.build_trie_nodes(conversations)
