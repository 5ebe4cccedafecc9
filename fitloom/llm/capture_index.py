"""A sorted two-level index from URL keys to records.

Each index line is a key, a space and a JSON entry. Lines are sorted and range-partitioned into shards.
``<name>.cdxj.gz`` stores a shard's lines in independently compressed blocks, and ``<name>.idx`` stores its sparse
index: the first key, offset and length of each block. A lookup binary-searches the shard key ranges and then the
sparse index, fetches the matching blocks with range reads, and binary-searches their lines. A URL can have any number
of captures, since they may span several blocks or shards.
"""

import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    explode_outer,
    from_json,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    when,
)

from fitloom.functions.columns import ColumnOrName
from fitloom.llm.batches import rows_to_batches, iter_rows, make_sliced_udf
from fitloom.llm.files import Folder, generate_file_name
from fitloom.llm.text import bind_once
from fitloom.llm.warc_records import GZIP_WBITS
from fitloom.plans.bounded import collect_at_most
from fitloom.plans.parallel import get_shuffle_partitions

BLOCK_LINES = 1_000
MAX_SHARDS = 100_000
BOUND_BYTES = 256
MAX_KEY_SENTINEL = b"\xff"
URL_PARTS_PATTERN = r"(?s)\A(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:[0-9]+)?([^?#]*)(?:\?([^#]*))?"


def url_key(uri: ColumnOrName) -> Column:
    """Return the SURT-style (reversed-host) key of a whitespace-free URI: ``com,example,blog)/post?a=1&b=2``.

    Case, scheme, user info, a leading ``www``, default ports, the fragment and query parameter order are ignored.
    """

    def build_key(lowercase_uri: Column) -> Column:
        host, port, path, query = (
            regexp_extract(lowercase_uri, URL_PARTS_PATTERN, group)
            for group in range(1, 5)
        )
        labels = reverse(split(regexp_replace(host, r"\Awww[0-9]*\.|\.\z", ""), r"\."))
        sorted_query = concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
        return concat_ws(
            "",
            array_join(labels, ","),
            when(~port.isin(":80", ":443"), port),
            lit(")"),
            when(path == "", "/").otherwise(path),
            when(query != "", sorted_query),
        )

    return bind_once(lower(uri), build_key)


def write_index(
    folder: Folder, entries: DataFrame, key: Column, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return one row per index shard with its key range.

    The shards are written as a side effect of evaluating the result, so materialize it immediately.
    """
    lines = entries.select(
        concat_ws(" ", key, to_json(struct("*"))).cast("binary").alias("line")
    )
    sorted_lines = lines.repartitionByRange(
        get_shuffle_partitions(entries.sparkSession), "line"
    ).sortWithinPartitions("line")
    schema = "name string, first binary, last binary, n_blocks bigint"
    return sorted_lines.mapInArrow(partial(_write_shard, folder, block_lines), schema)


def search_index(
    folder: Folder, shards: DataFrame, prefixes: DataFrame, entry_schema: str
) -> DataFrame:
    """Return the entries whose line starts with a value in the single-column ``prefixes``, once per distinct prefix.

    Only the shard key ranges are collected to the driver, and their count is checked against ``MAX_SHARDS``.
    """
    truncated_ranges = shards.select(
        "name", *(substring(bound, 1, BOUND_BYTES) for bound in ("first", "last"))
    )
    ranges = sorted(
        map(tuple, collect_at_most(truncated_ranges, MAX_SHARDS, "index shards")),
        key=itemgetter(1, 2),
    )
    distinct_prefixes = (
        prefixes.toDF("prefix").select(col("prefix").cast("binary")).dropna().distinct()
    )
    find_shards_udf = make_sliced_udf(
        partial(_find_matching_shards, ranges), "array<string>"
    )
    lookups = distinct_prefixes.select(
        explode_outer(find_shards_udf("prefix")).alias("name"), "prefix"
    ).dropna()
    sorted_lookups = lookups.repartition(
        get_shuffle_partitions(shards.sparkSession), "name"
    ).sortWithinPartitions("name", "prefix")
    matches = sorted_lookups.mapInArrow(
        partial(_search_partition, folder), "entry binary"
    )
    return matches.select(
        from_json(col("entry").cast("string"), entry_schema).alias("entry")
    ).select("entry.*")


def _write_shard(
    folder: Folder, block_lines: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    if not (block := list(islice(lines, block_lines))):
        return
    name = generate_file_name()
    first_key = _key(block[0])
    n_blocks = 0
    with folder.create(f"{name}.cdxj.gz") as data_file, folder.create(
        f"{name}.idx"
    ) as index_file:
        while block:
            compressed = zlib.compress(b"\n".join([*block, b""]), wbits=GZIP_WBITS)
            index_file.write(
                b"%b%d %d\n" % (_key(block[0]), data_file.tell(), len(compressed))
            )
            data_file.write(compressed)
            last_key, n_blocks, block = (
                _key(block[-1]),
                n_blocks + 1,
                list(islice(lines, block_lines)),
            )
    yield pa.record_batch(
        {
            "name": [name],
            "first": [first_key],
            "last": [last_key],
            "n_blocks": [n_blocks],
        }
    )


def _key(line: bytes) -> bytes:
    """Return the key of an index line, including the trailing space."""
    return line[: line.index(b" ") + 1]


def _find_matching_shards(
    ranges: list[tuple[str, bytes, bytes]], prefixes: pa.Array
) -> pa.Array:
    def find_overlapping(prefix: bytes) -> list[str]:
        start = bisect_left(ranges, prefix[:BOUND_BYTES], key=itemgetter(2))
        return [
            name
            for name, *_ in ranges[
                start : bisect_left(
                    ranges, prefix + MAX_KEY_SENTINEL, key=itemgetter(1)
                )
            ]
        ]

    return pa.array(map(find_overlapping, prefixes.to_pylist()), pa.list_(pa.string()))


def _search_partition(
    folder: Folder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name, lookups in groupby(iter_rows(batches), itemgetter("name")):
        lines = _search_shard(folder, name, map(itemgetter("prefix"), lookups))
        entries = ({"entry": line.partition(b" ")[2]} for line in lines)
        yield from rows_to_batches(entries, pa.schema({"entry": pa.binary()}), "entry")


def _search_shard(
    folder: Folder, name: str, prefixes: Iterable[bytes]
) -> Iterator[bytes]:
    """Yield the lines that start with each prefix. With ascending prefixes, each block is read at most once."""
    with folder.open(f"{name}.idx") as index_file:
        sparse_index = index_file.read().splitlines()
    with folder.open(f"{name}.cdxj.gz") as data_file:

        @lru_cache(maxsize=2)
        def read_block(block_number: int) -> list[bytes]:
            offset, length = map(int, sparse_index[block_number].split(b" ")[1:])
            return zlib.decompress(
                data_file.read_at(length, offset), GZIP_WBITS
            ).splitlines()

        for prefix in prefixes:
            start, end = (
                bisect_left(sparse_index, bound, key=_key)
                for bound in (prefix, prefix + MAX_KEY_SENTINEL)
            )
            for lines in map(read_block, range(max(start - 1, 0), end)):
                yield from lines[
                    bisect_left(lines, prefix) : bisect_left(
                        lines, prefix + MAX_KEY_SENTINEL
                    )
                ]
