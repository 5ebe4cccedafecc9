"""Near-duplicate clustering with MinHash and LSH banding (Broder 1997), without enumerating the pairs in a bucket.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that agree on a band of their signatures hash to the same bucket.
3. Each is compared with the smallest id in each of its buckets. This links nearly all duplicates in linear time.
4. Buckets that still span multiple connected components get the remaining comparisons, across components only.

Each comparison first verifies the signatures and then confirms the match on the full shingle sets. Both steps run in
tiles of bounded size, which emit only edges that merge components. Pages that share a template create skewed buckets
without meeting the similarity threshold, so an exact prefix filter separates them: as a distributed step for buckets
that span multiple tiles, and again within each tile. Texts are not shuffled unless the ids of the candidate
duplicates are too large to broadcast.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from fitloom.llm.batches import (
    build_binary_array,
    get_bytes_and_offsets,
    make_sliced_udf,
    sanitize_utf8,
)
from fitloom.llm.components import connected_components
from fitloom.llm.joins import join_with_minimal_shuffle
from fitloom.llm.shingles import (
    MINHASH_TYPE,
    SHINGLE_TYPE,
    PrefixIndex,
    in_prefix,
    count_overlaps,
    compute_shingle_sets,
    compute_sketches,
)
from fitloom.llm.text import SHINGLE_WORDS, temp_column_name
from fitloom.plans.arrays import from_ragged, to_numpy
from fitloom.plans.joins import join_summary
from fitloom.plans.lineage import stage_table
from fitloom.plans.parallel import group_with_fixed_partitions, repartition_small_input

VERIFICATION_TOLERANCE = 5.0
VERIFICATION_COLUMNS = (
    "group",
    "probes",
    "id",
    "version",
    "component",
    "size",
    "signature",
)


@dataclass(frozen=True)
class MinHashParams:
    """Documents match if the Jaccard similarity of their ``width``-word shingles is at least ``percent`` percent.

    With 32 bands of 4 rows, the false negative rate is 7 in a million for a pair at exactly 75 percent, and 5 in a
    hundred million at 80 percent. Each side of a tile holds about ``tile_documents`` documents or ``tile_shingles``
    shingles, whichever limit is reached first; these two settings do not affect the results.
    """

    percent: int = 75
    width: int = SHINGLE_WORDS
    bands: int = 32
    rows: int = 4
    tile_documents: int = 2_048
    tile_shingles: int = 2_000_000

    @property
    def length(self) -> int:
        return self.bands * self.rows

    @property
    def min_agreement(self) -> float:
        """The minimum number of matching MinHash values needed to pass signature verification.

        This is ``VERIFICATION_TOLERANCE`` standard deviations below the expected count for a pair at the threshold.
        """
        threshold = self.percent / 100
        return self.length * threshold - VERIFICATION_TOLERANCE * math.sqrt(
            self.length * threshold * (1 - threshold)
        )


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    params: MinHashParams = MinHashParams(),
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (smallest id in its connected component) and ``kept``.

    The smallest id in each cluster is kept. Texts are never truncated; a null or empty text has no shingles and
    matches nothing. Rows that share an id are treated as one document, using the text with the smallest hash. A row
    with a null id matches nothing, is kept and has a null component. Other columns are ignored, and empty input
    produces empty output.
    """
    search = _NearDuplicateSearch(docs, doc_id, text, params)
    clusters = search.classes().unionByName(search.nameless(), allowMissingColumns=True)
    aliases = {"id": doc_id, "size": "n_shingles", "component": "component_id"}
    is_kept = col("id").eqNullSafe(col("component"))
    return clusters.select(
        *(col(old).alias(new) for old, new in aliases.items()), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    params: MinHashParams = MinHashParams(),
) -> DataFrame:
    """Return one row, with all its columns, for each document that ``near_duplicates`` keeps."""
    clusters = _NearDuplicateSearch(docs, doc_id, text, params).classes()
    version_col = temp_column_name()
    affected = stage_table(
        clusters.filter("id <> component or n_rows > 1").select(
            "id", "component", "version"
        )
    )
    unaffected = join_with_minimal_shuffle(
        docs, affected.select(col("id").alias(doc_id)), [doc_id], "left_anti"
    )
    kept_versions = affected.filter("id = component").select(
        col("id").alias(doc_id), col("version").alias(version_col)
    )
    kept_rows = join_with_minimal_shuffle(
        docs.withColumn(version_col, _version(text)),
        kept_versions,
        [doc_id, version_col],
        "left_semi",
    )
    # Start the union with an empty DataFrame to restore the column order, which the joins change.
    return (
        docs.limit(0)
        .unionByName(unaffected)
        .unionByName(kept_rows.drop(version_col).dropDuplicates([doc_id]))
    )


class _NearDuplicateSearch:
    """Holds the intermediate DataFrames of one near-duplicate search.

    Members of a ``group`` that are flagged with ``probes`` are compared with all other members of that group.
    """

    def __init__(self, docs: DataFrame, doc_id: str, text: str, params: MinHashParams):
        self._params = params
        columns = (
            col(doc_id).alias("id"),
            _version(text).alias("version"),
            sanitize_utf8(text).alias("text"),
        )
        self._rows = docs.select(*columns)
        self._documents = stage_table(self._sketch_documents())
        representative_aggs = F.min("id").alias("id"), min_by("version", "id").alias(
            "version"
        )
        identical_sets = self._documents.filter("size > 0").groupBy(
            "digest", "size", "signature"
        )
        self._sets = stage_table(
            identical_sets.agg(*representative_aggs, count("*").alias("copies"))
        )

    def nameless(self) -> DataFrame:
        """Return the shingle count (``size``) of each row with a null id."""
        return self._rows.filter("id is null").select(
            self._sketch()["size"].alias("size")
        )

    def classes(self) -> DataFrame:
        """Cluster the documents and return ``id``, ``version``, ``n_rows``, ``size`` and ``component`` for each."""
        buckets = stage_table(self._shared_buckets())
        components = connected_components(self._links(self._stars(buckets)))
        if not (unresolved := self._undecided(buckets, components)).isEmpty():
            components = connected_components(components.union(self._links(unresolved)))
        representatives = self._sets.filter("copies > 1").join(components, "id", "left")
        digest_components = representatives.select(
            "digest", "copies", coalesce("component", "id").alias("inherited")
        )
        documents = self._documents.drop("signature").join(components, "id", "left")
        joined = join_summary(
            documents, digest_components, ["digest"], "copies", "left"
        )
        component = coalesce("inherited", "component", "id").alias("component")
        return joined.select("id", "version", "n_rows", "size", component)

    def _sketch(self) -> Column:
        sketch_fn = partial(
            compute_sketches, width=self._params.width, length=self._params.length
        )
        return make_sliced_udf(
            sketch_fn, "size bigint, digest binary, signature binary"
        )("text")

    def _sketch_documents(self) -> DataFrame:
        rows = repartition_small_input(self._rows.filter("id is not null")).withColumn(
            "sketch", self._sketch()
        )
        min_version = F.min(struct("version", "sketch")).alias("chosen")
        documents = rows.groupBy("id").agg(min_version, count("*").alias("n_rows"))
        return documents.select("id", "n_rows", "chosen.version", "chosen.sketch.*")

    def _shared_buckets(self) -> DataFrame:
        """Return the members of each LSH bucket with more than one member, with its smallest id as ``first``."""
        band_bytes = self._params.rows * MINHASH_TYPE.itemsize
        banded = self._sets.withColumn(
            "band", explode(sequence(lit(0), lit(self._params.bands - 1)))
        )
        bucket = xxhash64(
            "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
        )
        members = banded.select(bucket.alias("bucket"), "id", "size")
        bucket_stats = members.groupBy("bucket").agg(
            F.min("id").alias("first"), count("*").alias("members")
        )
        return join_summary(
            members, bucket_stats.filter("members > 1"), ["bucket"], "members"
        )

    def _stars(self, buckets: DataFrame) -> DataFrame:
        """Build one star group per ``first`` id, in which that document probes the members of all its buckets."""
        members = buckets.select("first", "id", "size").distinct()
        first_id, member_id = col("first"), col("id")
        return stage_table(
            members.withColumns(
                {
                    "bucket": first_id,
                    "group": first_id,
                    "probes": member_id == first_id,
                    "component": member_id,
                }
            )
        )

    def _undecided(self, buckets: DataFrame, components: DataFrame) -> DataFrame:
        """Return the buckets whose members, excluding the first, span multiple components. Skewed buckets are split."""
        members = buckets.filter("members > 2 and id <> first").join(
            components, "id", "left"
        )
        unresolved = stage_table(
            _select_multi_component_buckets(
                members.withColumn("component", coalesce("component", "id"))
            )
        )
        is_skewed = col("strays") > self._params.tile_documents
        if (skewed := unresolved.filter(is_skewed)).isEmpty():
            return unresolved
        # A count filter prunes most skewed buckets. Only the remaining ones justify the prefix filter's extra shuffles.
        shared_shingles = self._shared_shingles(skewed)
        counts = shared_shingles.groupBy("id", "size").count()
        has_min_overlap = in_prefix(
            col("count"), col("size"), self._params.percent, as_smaller=False
        )
        skewed = stage_table(
            skewed.join(counts.filter(has_min_overlap), "id", "left_semi")
        )
        probe_counts = skewed.groupBy("bucket").agg(count_if("probes").alias("strays"))
        if probe_counts.filter(is_skewed).count():
            rebucketed = skewed.join(self._circles(shared_shingles), "id").withColumn(
                "bucket", xxhash64("bucket", "circle")
            )
            skewed = stage_table(
                _select_multi_component_buckets(stage_table(rebucketed))
            )
        return unresolved.filter(~is_skewed).unionByName(skewed)

    def _shared_shingles(self, members: DataFrame) -> DataFrame:
        """Return each member's shingles that occur in other components, with their document frequency (``holders``)."""
        shingles = make_sliced_udf(
            partial(_build_shingle_lists, width=self._params.width), "array<bigint>"
        )("text")
        texts = self._texts_of(
            self._sets.join(members, "id", "left_semi")
        ).dropDuplicates(["id"])
        texts = texts.join(members.select("id", "component", "size").distinct(), "id")
        exploded = stage_table(
            texts.select(
                "id", "component", "size", explode_outer(shingles).alias("shingle")
            )
        )
        shared_counts = (
            exploded.groupBy("shingle")
            .agg(*_bucket_aggregates())
            .filter("spans")
            .drop("spans")
        )
        return join_summary(exploded, shared_counts, ["shingle"], "holders")

    def _circles(self, shared_shingles: DataFrame) -> DataFrame:
        """Assign a blocking key (``circle``) to each id that could match another component. No match crosses blocks.

        With shingles ordered rarest first, two matching sets share a shingle in their prefixes, so all documents
        with such a shingle in their prefix are connected to the smallest id among them. Template shingles are the
        most frequent, so they do not connect any pages.
        """
        remaining = (
            row_number()
            .over(Window.partitionBy("id").orderBy(desc("holders"), "shingle"))
            .cast("bigint")
        )
        is_in_prefix = partial(
            in_prefix, col("left"), col("size"), self._params.percent
        )
        ranked = shared_shingles.withColumn("left", remaining).drop("holders")
        prefixes = stage_table(ranked.filter(is_in_prefix(as_smaller=False)))
        in_short_prefix = F.max(is_in_prefix(as_smaller=True)).alias("suits_smaller")
        shingle_stats = prefixes.groupBy("shingle").agg(
            *_bucket_aggregates(), in_short_prefix, F.min("id").alias("first")
        )
        candidates = join_summary(
            prefixes,
            shingle_stats.filter("spans and suits_smaller"),
            ["shingle"],
            "holders",
        )
        edges = stage_table(candidates.select("id", "first").distinct())
        blocks = (
            edges.select("id")
            .distinct()
            .join(connected_components(edges), "id", "left")
        )
        return blocks.select("id", coalesce("component", "id").alias("circle"))

    def _links(self, members: DataFrame) -> DataFrame:
        """Return confirmed edges between components, verifying signatures per bucket and comparing sets per group."""
        params = self._params
        signatures = self._sets.select("id", "version", "signature")
        schema = members.join(signatures, "id").select(*VERIFICATION_COLUMNS).schema
        verified = self._tiles(members, "bucket", signatures).applyInArrow(
            lambda tile: _verify_signatures(tile, params), schema
        )
        candidates = stage_table(verified.distinct())
        packed = make_sliced_udf(
            lambda texts: build_binary_array(
                *compute_shingle_sets(texts, params.width)
            ),
            "binary",
        )("text")
        shingle_sets = (
            self._texts_of(candidates)
            .select("id", packed.alias("set"))
            .dropDuplicates(["id"])
        )
        edge_schema = candidates.select(
            col("id").alias("a"), col("id").alias("b")
        ).schema
        return self._tiles(candidates, "group", shingle_sets).applyInArrow(
            lambda tile: _confirm_exact_matches(tile, params), edge_schema
        )

    def _texts_of(self, versions: DataFrame) -> DataFrame:
        return join_with_minimal_shuffle(
            self._rows, versions.select("id", "version"), ["id", "version"], "left_semi"
        )

    def _tiles(self, members: DataFrame, by: str, payload: DataFrame) -> GroupedData:
        """Join ``payload`` and tile each ``by`` group, with probing members as rows and all members as columns."""
        weight = greatest(
            lit(1 / self._params.tile_documents),
            col("size") / self._params.tile_shingles,
        )
        grid_shapes = members.groupBy(by).agg(
            ceil(F.sum(when(col("probes"), weight))).alias("height"),
            ceil(F.sum(weight)).alias("width"),
        )
        joined = join_summary(
            members.join(payload, "id"),
            grid_shapes.filter("width > 1"),
            [by],
            "width",
            "left",
        )
        return group_with_fixed_partitions(
            joined.select("*", inline(_assign_tiles())), by, "row", "column"
        )


def _version(text: str) -> Column:
    return xxhash64(sanitize_utf8(text))


def _bucket_aggregates() -> tuple[Column, Column]:
    return (F.min("component") < F.max("component")).alias("spans"), count("*").alias(
        "holders"
    )


def _select_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Members outside the bucket's largest component are counted in ``strays`` and flagged with ``probes``. The largest
    component is used as the group key, so that buckets dominated by the same cluster share one copy of its sets.
    """
    members = members.select("bucket", "id", "size", "component")
    largest = F.max(struct("count", "component"))
    component_counts = members.groupBy("bucket", "component").count()
    bucket_stats = component_counts.groupBy("bucket").agg(
        largest["component"].alias("group"),
        F.sum("count").alias("members"),
        (F.sum("count") - largest["count"]).alias("strays"),
    )
    joined = join_summary(
        members, bucket_stats.filter("strays > 0"), ["bucket"], "members"
    )
    return joined.withColumn("probes", col("component") != col("group"))


def _assign_tiles() -> Column:
    """Return the tiles a member is replicated to, flagged as probe side (``asks``), build side (``answers``) or both."""
    height = coalesce("height", lit(1))
    width = coalesce("width", lit(1))
    own_row = pmod(xxhash64("id"), height)
    own_column = pmod(xxhash64("id"), width)

    def make_tile(row: Column, column: Column) -> Column:
        is_probe = col("probes") & (row == own_row)
        is_build = column == own_column
        return struct(
            row.alias("row"),
            column.alias("column"),
            is_probe.alias("asks"),
            is_build.alias("answers"),
        )

    column_tiles = transform(
        sequence(lit(0), height - 1), lambda row: make_tile(row, own_column)
    )
    row_tiles = transform(
        sequence(lit(0), width - 1), lambda column: make_tile(own_row, column)
    )
    return when(
        col("probes"),
        concat(column_tiles, F.filter(row_tiles, lambda tile: ~tile["answers"])),
    ).otherwise(column_tiles)


def _build_shingle_lists(texts: pa.Array, width: int) -> pa.ListArray:
    shingles, offsets = compute_shingle_sets(texts, width)
    return from_ragged(shingles.view(np.int64), np.diff(offsets))


class _Tile:
    """The members of one tile, with integer component labels that are updated as components merge."""

    def __init__(self, rows: pa.Table, params: MinHashParams):
        components = rows["component"].combine_chunks().dictionary_encode()
        self.names = components.dictionary
        self.classes = components.indices.to_numpy().copy()
        self.asking = np.flatnonzero(to_numpy(rows["asks"]))
        self.answers = to_numpy(rows["answers"])
        self._min_agreement = params.min_agreement
        self._minima = (
            get_bytes_and_offsets(rows["signature"].combine_chunks())[0]
            .view(MINHASH_TYPE)
            .reshape(len(rows), -1)
        )

    def verified(self, probe: int, mask: np.ndarray) -> np.ndarray:
        """Return the build-side members in ``mask`` from other components whose signatures pass against ``probe``."""
        candidates = np.flatnonzero(
            mask & self.answers & (self.classes != self.classes[probe])
        )
        agreement = (self._minima[candidates] == self._minima[probe]).sum(
            axis=1, dtype=np.int16
        )
        return candidates[agreement >= self._min_agreement]


def _verify_signatures(rows: pa.Table, params: MinHashParams) -> pa.Table:
    """Return the members of pairs that pass signature verification, skipping pairs where both already have a match."""
    tile = _Tile(rows, params)
    has_match = np.zeros(len(rows), bool)
    for probe in tile.asking:
        matches = tile.verified(probe, ~has_match)
        if len(matches) or has_match[probe] or len(tile.verified(probe, has_match)):
            has_match[probe] = has_match[matches] = True
    return rows.select(VERIFICATION_COLUMNS).filter(has_match)


def _confirm_exact_matches(rows: pa.Table, params: MinHashParams) -> pa.Table:
    """Return an edge from each component to the smallest one it merges with in this tile, by exact Jaccard similarity."""
    rows = rows.sort_by("component")
    tile = _Tile(rows, params)
    sizes = to_numpy(rows["size"])
    shingle_sets = [
        np.frombuffer(packed.as_buffer(), SHINGLE_TYPE) for packed in rows["set"]
    ]
    roots = np.arange(len(tile.names))
    initial_labels = tile.classes.copy()
    # With a single probe, scanning each set once is cheaper than building an index.
    index = PrefixIndex(shingle_sets, params.percent) if len(tile.asking) > 1 else None
    has_probed = np.zeros(len(rows), bool)
    for probe in tile.asking:
        has_probed[probe] = True
        is_new_pair = ~(has_probed & tile.answers[probe])
        if len(
            candidates := tile.verified(
                probe, is_new_pair & index.may_link(probe) if index else is_new_pair
            )
        ):
            overlaps = count_overlaps(
                shingle_sets[probe],
                [shingle_sets[candidate] for candidate in candidates],
            )
            matches = candidates[
                100 * overlaps
                >= params.percent * (sizes[probe] + sizes[candidates] - overlaps)
            ]
            labels_to_merge = tile.classes[np.append(matches, probe)]
            tile.classes[np.isin(tile.classes, labels_to_merge)] = labels_to_merge.min()
    roots[initial_labels] = tile.classes
    merged = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"a": tile.names.take(merged), "b": tile.names.take(roots[merged])})
