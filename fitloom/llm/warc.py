"""Store web pages as WARC files with a capture index, so single URLs or whole sites can be read without a full scan.

``<path>/records`` holds the WARC files, ``<path>/index`` holds the ``capture_index`` shards, and the ``<path>/shards``
table lists the shards of the latest write. Deduplication uses digests only, so payloads are written by the tasks that
read them. Payloads that may be duplicates are shuffled only if the set of duplicates is too large to broadcast.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    nullif,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring_index,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.functions.columns import ColumnOrName
from fitloom.llm.batches import rows_to_batches, iter_rows, sanitize_utf8
from fitloom.llm.capture_index import BLOCK_LINES, search_index, url_key, write_index
from fitloom.llm.files import Folder, generate_file_name
from fitloom.llm.joins import join_with_minimal_shuffle
from fitloom.llm.text import null_to_empty
from fitloom.llm.warc_records import WarcRecord
from fitloom.plans.joins import join_summary
from fitloom.plans.lineage import stage_table
from fitloom.plans.parallel import get_shuffle_partitions, repartition_small_input
from fitloom.sources.outputs import OutputFolder

MIN_REVISIT_BYTES = 100
FILE_BYTES = 2**30
READ_SPAN_BYTES = 2**21
MAX_OPEN_FILES = 32
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URI = "about:blank"

LOCATION_SCHEMA = "id bigint, uri string, file string, offset bigint, length bigint"
INDEX_ENTRY_SCHEMA = (
    f"{LOCATION_SCHEMA}, digest string, original struct<{LOCATION_SCHEMA}>"
)
CAPTURE_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)


class WebArchive:
    """A WARC archive stored at ``path``, which defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._tables = OutputFolder(spark, path)
        self._records, self._index = (
            Folder.at(spark, f"{self._tables.path}/{name}")
            for name in ("records", "index")
        )

    def write(
        self,
        pages: DataFrame,
        page_id: str = "page_id",
        url: str = "url",
        html: str = "html",
        date: str = UNKNOWN_DATE,
        file_bytes: int = FILE_BYTES,
        block_lines: int = BLOCK_LINES,
    ) -> DataFrame:
        """Write and index one record per row, with the UTF-8 encoded HTML as its payload. Returns the index shards.

        Identical payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the row with the smallest integer id is
        written as a response record and the others as revisit records that refer to it. Rows that tie for that id, or
        have a null id, are all responses. Null HTML is treated as empty, HTML is never truncated, and a null or empty
        URL becomes ``UNKNOWN_URI``. Duplicate rows each get a record, other columns are ignored, and an empty table
        gives an empty archive.
        """
        payload = null_to_empty(html).cast("binary")
        captures = repartition_small_input(pages).select(
            col(page_id).cast("bigint").alias("id"),
            _sanitize_target_uri(url).alias("uri"),
            sha2(payload, 256).alias("digest"),
            F.length(payload).alias("size"),
            payload.alias("payload"),
        )
        dedup_candidates = stage_table(
            captures.drop("payload").where(col("size") >= MIN_REVISIT_BYTES)
        )
        digest_counts = dedup_candidates.groupBy("digest").agg(
            F.min("id").alias("first"), count("*").alias("copies")
        )
        duplicate_digests = stage_table(digest_counts.where("copies > 1"))
        duplicates = stage_table(
            join_summary(dedup_candidates, duplicate_digests, ["digest"], "copies")
            .where("id > first")
            .drop("copies")
        )

        write_partition = partial(
            _write_files,
            self._records,
            date,
            file_bytes,
            to_arrow_schema(StructType.fromDDL(INDEX_ENTRY_SCHEMA)),
        )
        deduplicated = join_with_minimal_shuffle(
            captures, duplicates.select("id", "digest"), ["id", "digest"], "left_anti"
        )
        responses = stage_table(
            deduplicated.mapInArrow(write_partition, INDEX_ENTRY_SCHEMA)
        )
        original_location = F.min(
            struct("id", "uri", "file", "offset", "length")
        ).alias("original")
        originals = (
            responses.join(duplicate_digests, "digest")
            .where("id = first")
            .groupBy("digest", "copies")
            .agg(original_location)
        )
        revisits = stage_table(
            join_summary(duplicates, originals, ["digest"], "copies").mapInArrow(
                write_partition, INDEX_ENTRY_SCHEMA
            )
        )
        shards = write_index(
            self._index, responses.unionByName(revisits), url_key("uri"), block_lines
        )
        return self._tables.write("shards", shards)

    def fetch(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """Read every capture whose URL key matches one of ``urls`` from its WARC record, returning each once.

        The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (for a revisit, the id of the original
        response) and the full ``payload``. A record that fails validation raises ``ArchiveError``.
        """
        return self._read(
            urls.select(concat(url_key(_sanitize_target_uri(url)), lit(" ")))
        )

    def fetch_domains(self, domains: DataFrame, domain: str = "domain") -> DataFrame:
        """Like ``fetch``, but return all captures of each domain and its subdomains."""
        host = substring_index(url_key(_sanitize_target_uri(domain)), ")", 1)
        return self._read(
            domains.select(
                explode(array(*(concat(host, lit(delimiter)) for delimiter in "),:")))
            )
        )

    def _read(self, prefixes: DataFrame) -> DataFrame:
        entries = search_index(
            self._index, self._tables.read("shards"), prefixes, INDEX_ENTRY_SCHEMA
        )
        span = floor(col("offset") / READ_SPAN_BYTES).alias("span")
        locations = entries.select("file", span, "offset", "length", "original")
        unique_locations = locations.repartition(
            get_shuffle_partitions(locations.sparkSession), "file", "span"
        ).distinct()
        read_partition = partial(
            _read_records,
            self._records,
            to_arrow_schema(StructType.fromDDL(CAPTURE_SCHEMA)),
        )
        return unique_locations.sortWithinPartitions("file", "offset").mapInArrow(
            read_partition, CAPTURE_SCHEMA
        )


def _sanitize_target_uri(url: ColumnOrName) -> Column:
    """Make a URL safe for a WARC header by removing control characters and percent-encoding spaces."""
    cleaned = replace(
        regexp_replace(trim(sanitize_utf8(url)), r"[\x00-\x1F\x7F]", ""),
        lit(" "),
        lit("%20"),
    )
    return coalesce(nullif(cleaned, lit("")), lit(UNKNOWN_URI))


def _write_files(
    folder: Folder,
    date: str,
    file_bytes: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def write_file(pages: Iterable[dict]) -> Iterator[dict]:
        name = f"{generate_file_name()}.warc.gz"
        with folder.create(name) as file:
            file.write(WarcRecord.info(name, date).compress())
            for page in pages:
                offset, length = file.tell(), file.write(
                    WarcRecord.capture(page, date).compress()
                )
                yield page | {
                    "file": name,
                    "offset": offset,
                    "length": length,
                    "payload": None,
                }
                if offset + length >= file_bytes:
                    break

    rows = iter_rows(batches)
    return rows_to_batches(
        chain.from_iterable(write_file(chain([first], rows)) for first in rows),
        schema,
        "uri",
    )


def _read_records(
    folder: Folder, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    open_cached = lru_cache(MAX_OPEN_FILES)(folder.open)

    def read_record(location: dict) -> WarcRecord:
        return WarcRecord.decompress(
            open_cached(location["file"]).read_at(
                location["length"], location["offset"]
            )
        )

    def read_capture(entry: dict) -> dict:
        record = read_record(entry)
        response = read_record(entry["original"]) if entry["original"] else record
        return {
            "page_id": record.page_id,
            "url": record.headers["WARC-Target-URI"],
            "record_type": record.headers["WARC-Type"],
            "refers_to": response.page_id if entry["original"] else None,
            "payload": response.payload_for(record),
        }

    return rows_to_batches(map(read_capture, iter_rows(batches)), schema, "payload")
