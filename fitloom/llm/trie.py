"""Build a prefix trie of conversations and compute the savings from sharing common prefixes.

Texts are hashed in the tasks that read them and are never shuffled. A prefix is identified by running sums of hashes
of its turns and their depths, so a conversation of any length can be range-partitioned, and conversations that share
a prefix are only counted, never collected. Subtree totals are computed by centroid decomposition.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    length,
    lit,
    md5,
    octet_length,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from fitloom.llm.batches import rows_to_batches, iter_rows
from fitloom.llm.centroids import compute_subtree_totals
from fitloom.llm.text import null_to_empty
from fitloom.plans.joins import join_summary, with_group_size
from fitloom.plans.lineage import stage_table
from fitloom.plans.ranges import RangePartitionedWindow

PREFIX_CHARS = 32
HASH_TERMS = 4
IDS_PER_PIECE_BITS = 16
SUBTREE_SUM_COLUMNS = ("n_leaves", "saved_tokens")


def build_conversation_steps(
    turns: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return each turn's integer ``conv_id``, 1-based ``depth``, ``digest`` of role and text, and text ``bytes``.

    Each conversation also gets a root step at depth 0 with no text. Null turn numbers sort first, and a null role or
    text is treated as empty. Duplicate rows are separate turns. Ties on turn number are broken by role, text prefix,
    size and finally digest. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    normalized = turns.select(
        col(conv_id).cast("bigint"), turn, null_to_empty(role), null_to_empty(text)
    )
    normalized = normalized.toDF("conv_id", "turn", "role", "text").filter(
        "conv_id is not null"
    )
    derived_columns = {
        "opening": substring("text", 1, PREFIX_CHARS),
        "bytes": octet_length("text").cast("bigint"),
        "digest": _md5_digest(length("role"), col("role"), col("text")),
    }
    window = RangePartitionedWindow(
        stage_table(normalized.withColumns(derived_columns).drop("text")),
        ["turn", "role", *derived_columns],
        ["conv_id"],
    )
    step = struct("depth", "digest", "bytes")
    root_step = struct(
        lit(0).alias("depth"), lit(b"").alias("digest"), lit(0).alias("bytes")
    )
    step_array = when(col("depth") == 1, array(root_step, step)).otherwise(array(step))
    return stage_table(
        window.with_columns(depth=window.row_number()).select(
            "conv_id", inline(step_array)
        )
    )


class PrefixTrie:
    """A trie with one node per distinct prefix in the output of ``build_conversation_steps``. The root has no turns.

    A conversation is a member of every node on its path. ``steps`` is scanned several times, so stage it first if it
    is expensive to compute. Empty input gives no nodes. ``task_nodes`` is passed to ``compute_subtree_totals``.
    """

    def __init__(self, steps: DataFrame, task_nodes: int | None = None):
        window = RangePartitionedWindow(steps, ["depth"], ["conv_id"])
        terms = [
            shiftrightunsigned(xxhash64(lit(seed), "depth", "digest"), 32)
            for seed in range(HASH_TERMS)
        ]
        sums = window.running_sums(
            *terms, *(when(col("depth") <= 1, term) for term in terms)
        )
        id_columns = {
            "node": _md5_digest(*sums[:HASH_TERMS]),
            "parent": _md5_digest(*(total - term for total, term in zip(sums, terms))),
            "top": _md5_digest(*sums[HASH_TERMS:]),
        }
        steps_with_ids = window.tag(
            with_group_size(steps, ["conv_id"], "steps")
        ).withColumns(id_columns)
        remaining_steps = (col("steps") - col("depth") - 1).alias("left")
        self._paths = stage_table(
            steps_with_ids.select(
                col("conv_id").alias("path"),
                "depth",
                *id_columns,
                "bytes",
                remaining_steps,
            )
        )
        self._task_nodes = task_nodes

    def members(self) -> DataFrame:
        """Return the ``node`` for each ``conv_id`` and ``depth``, and whether the conversation ``ends`` there."""
        return self._paths.select(
            col("path").alias("conv_id"),
            "depth",
            "node",
            (col("left") == 0).alias("ends"),
        )

    def nodes(self) -> DataFrame:
        """Return one row per ``node``, with its smallest member ``conv_id`` and the ``depth`` of the node's last turn.

        Also includes ``parent_conv_id``, the member and child counts, and the subtree totals ``n_leaves`` and
        ``saved_tokens`` (the UTF-8 bytes saved by storing each turn once instead of once per member).
        """
        node_counts = self._paths.groupBy(
            "node", "parent", "top", "depth", "bytes"
        ).agg(
            F.min("path").alias("path"),
            count("*").alias("n_convs"),
            F.sum(col("left") + 1).alias("weight"),
        )
        node_values = (col("weight") == col("n_convs")).cast("bigint"), (
            col("n_convs") - 1
        ) * col("bytes")
        nodes = stage_table(
            node_counts.withColumns(dict(zip(SUBTREE_SUM_COLUMNS, node_values))).drop(
                "bytes"
            )
        )

        # Removing the root leaves one tree per first turn. The root's subtree totals are the global totals.
        global_totals = nodes.agg(*map(F.sum, SUBTREE_SUM_COLUMNS)).first()
        root = nodes.filter("depth = 0").drop("top", "weight")
        root = root.withColumns(
            {
                name: lit(total).cast("bigint")
                for name, total in zip(SUBTREE_SUM_COLUMNS, global_totals)
            }
        )
        subtree_totals = compute_subtree_totals(
            nodes.filter("depth > 0"),
            self._paths,
            SUBTREE_SUM_COLUMNS,
            self._task_nodes,
        ).unionByName(root)

        # A single-member parent has the same smallest member as its child, so only shared parents need a join.
        shared_parents = (
            nodes.filter("n_convs > 1")
            .select("node", "path", "n_convs")
            .toDF("parent", "parent_path", "size")
        )
        child_counts = nodes.groupBy(col("parent").alias("node")).agg(
            count("*").alias("n_children")
        )
        return (
            join_summary(subtree_totals, shared_parents, ["parent"], "size", "left")
            .join(child_counts.hint("merge"), "node", "left")
            .select(
                col("path").alias("conv_id"),
                "depth",
                when(col("depth") > 0, coalesce("parent_path", "path")).alias(
                    "parent_conv_id"
                ),
                "n_convs",
                coalesce("n_children", lit(0)).alias("n_children"),
                *SUBTREE_SUM_COLUMNS,
                "node",
            )
        )

    def report(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, a hash of the sorted, comma-joined conversation ids ending at each.

        The ids are sorted and serialized in chunks of bounded size. SHA-256 is sequential, so a node's chunks are then
        streamed through a single task, which holds one chunk in memory at a time.
        """
        final_steps = self.members().filter("ends")
        chunk_id = shiftright("conv_id", IDS_PER_PIECE_BITS).alias("piece")
        joined_ids = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids")
        chunks = (
            final_steps.groupBy("node", chunk_id)
            .agg(joined_ids)
            .repartition("node")
            .sortWithinPartitions("node", "piece")
        )
        digests = chunks.mapInArrow(
            _hash_pieces, "node binary, ends_sha256 string"
        ).hint("merge")
        fill_values = {"ends_sha256": hashlib.sha256().hexdigest()}
        return (
            self.nodes().join(digests, "node", "left").drop("node").fillna(fill_values)
        )


def _md5_digest(*parts: Column) -> Column:
    return unhex(md5(concat_ws(":", *parts)))


def _hash_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_node_chunks(node: bytes, chunks: Iterator[dict]) -> dict:
        digest = hashlib.sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            digest.update(f",{chunk['ids']}".encode())
        return {"node": node, "ends_sha256": digest.hexdigest()}

    rows = (
        hash_node_chunks(*group)
        for group in groupby(iter_rows(batches), itemgetter("node"))
    )
    return rows_to_batches(
        rows,
        pa.schema({"node": pa.binary(), "ends_sha256": pa.string()}),
        "ends_sha256",
    )
