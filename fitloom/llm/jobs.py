"""Jobs that run each corpus operator over the full standard tables and return a report.

Reports replace large operator outputs with digests, so that runs are cheap to store and compare.
An empty ``tokenizer_dir`` falls back to the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from fitloom.llm.batches import configure_arrow_batch_size
from fitloom.llm.bpe import ChunkedBpe
from fitloom.llm.fingerprints import DEFAULT_SCALE, with_sketch
from fitloom.llm.importance import ImportanceParams, compute_importance_ranks
from fitloom.llm.licenses import MIN_CONTAINMENT_PERCENT, scan_licenses
from fitloom.llm.minhash import near_duplicates
from fitloom.llm.packing import SEQUENCE_TOKENS, pack_documents
from fitloom.llm.quality import MIN_LOG_RATIO
from fitloom.llm.secrets import SecretScanner
from fitloom.llm.tables import (
    BENCHMARK,
    BYTE_TOKENIZER,
    CONVERSATIONS,
    DOCUMENTS,
    EOS_TOKEN_ID,
    PAGES,
    URL_LABELS,
    URL_RULES,
    WORD_TOKENIZER,
    is_held_out,
    train_quality_model,
    train_toxicity_model,
)
from fitloom.llm.token_files import TokenFiles
from fitloom.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from fitloom.llm.toxicity import ToxicityParams
from fitloom.llm.trie import PrefixTrie, build_conversation_steps
from fitloom.llm.urls import RuleSet, UrlFilter
from fitloom.llm.warc import UNKNOWN_DATE, WebArchive
from fitloom.plans.parallel import repartition_small_input

COUNTED_SECRET_KINDS = ("assign", "access", "hex")


def quality_verdicts(
    spark: SparkSession, data_dir: str, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Report each document's text statistics, similarity to the trusted documents, and keep/drop decision."""
    docs = _read_document_texts(spark, data_dir)
    assessed = train_quality_model(docs, data_dir).assess(
        repartition_small_input(docs), threshold=min_log_ratio
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_rows: int = ToxicityParams.max_rows
) -> DataFrame:
    """Score each document for toxicity with a model trained on up to ``max_rows`` labels, excluding the holdout set."""
    docs = _read_document_texts(spark, data_dir)
    scored = train_toxicity_model(
        docs, data_dir, ToxicityParams(max_rows=max_rows)
    ).classify(repartition_small_input(docs))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts and a digest for the three most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    count_cols = (
        size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in COUNTED_SECRET_KINDS
    )
    digest = sha2(format_spans(filter_spans(*COUNTED_SECRET_KINDS)), 256).alias(
        "base_sha256"
    )
    scanned = SecretScanner().scan(
        repartition_small_input(_read_document_texts(spark, data_dir))
    )
    return scanned.select(
        "doc_id", *count_cols, digest, format_spans(col("spans")).alias("spans")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """BPE-encode and then decode each document, reusing the encodings of chunks shared across documents."""
    codec = ChunkedBpe(
        TextEncoder.load(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    )
    return codec.encode(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Write the pages to an indexed web archive, then read each one back by URL."""
    configure_arrow_batch_size(spark)
    pages = PAGES.read(spark, data_dir)
    archive = WebArchive(spark, output_dir)
    archive.write(pages, date=date)
    return archive.fetch(pages).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one document to keep per cluster."""
    return near_duplicates(_read_document_texts(spark, data_dir))


def document_sketches(
    spark: SparkSession, data_dir: str, scale: int = DEFAULT_SCALE
) -> DataFrame:
    """Fingerprint each document with a scaled sketch of its shingles."""
    return with_sketch(
        repartition_small_input(_read_document_texts(spark, data_dir)), scale=scale
    ).drop("text")


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str = "",
) -> DataFrame:
    """Write the corpus as flat token files, then read them back and report one row per document."""
    files = TokenFiles(spark, output_dir)
    files.write(
        _read_document_texts(spark, data_dir),
        TextEncoder.load(resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)),
        EOS_TOKEN_ID,
    )
    return files.read(packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_findings(
    spark: SparkSession, data_dir: str, percent: int = MIN_CONTAINMENT_PERCENT
) -> DataFrame:
    """Label each document with the licenses it mentions by name or whose notice it contains."""
    return scan_licenses(_read_document_texts(spark, data_dir), percent=percent).drop(
        "matches"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str = "",
) -> DataFrame:
    """Pack all documents into training sequences and report the sequence and offset of each piece."""
    encoder = TextEncoder.load(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    pieces = pack_documents(
        _read_document_texts(spark, data_dir), encoder, EOS_TOKEN_ID, capacity=capacity
    )
    digest = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def importance_sample(
    spark: SparkSession, data_dir: str, percent: int = ImportanceParams.percent
) -> DataFrame:
    """Weight each document by its similarity to the benchmark texts and rank the sampled ``percent`` percent."""
    docs = _read_document_texts(spark, data_dir)
    target = BENCHMARK.read(spark, data_dir)
    return compute_importance_ranks(
        docs, target, params=ImportanceParams(percent=percent)
    ).drop("n_words")


def url_verdicts(spark: SparkSession, data_dir: str, lists_dir: str = "") -> DataFrame:
    """Allow or block each page based on its URL.

    The ``url_rules`` and ``url_labels`` tables are read from ``lists_dir``, which defaults to ``data_dir``.
    """
    rules, labeled_urls = (
        table.read(spark, lists_dir or data_dir) for table in (URL_RULES, URL_LABELS)
    )
    pages = PAGES.read(spark, data_dir).select("page_id", "url")
    return (
        UrlFilter.fit(labeled_urls, RuleSet.from_table(rules)).judge(pages).drop("url")
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix, how many conversations share it, and the savings in its subtree."""
    return PrefixTrie(
        build_conversation_steps(CONVERSATIONS.read(spark, data_dir))
    ).report()


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
