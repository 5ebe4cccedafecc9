import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models

from fitloom.llm import tokenizing
from fitloom.llm.bpe import ChunkedBpe, chunk_by_content
from fitloom.llm.tokenizing import TextEncoder
from fitloom.plans.bounded import create_small_dataframe
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r.,'aZ9é漢😀\xa0 ́\x1c\x85",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "...",
]


def generate_random_texts(count: int, length: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(length))) for _ in range(count)
    ]


def encode_with_reference_tokenizer(
    encoder: TextEncoder, text: str | None
) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_encoder", "word_encoder"])
def test_cached_encoding_matches_reference_even_when_cache_is_full(
    request, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_WORDS", 300)
    encoder = TextEncoder(request.getfixturevalue(name).tokenizer.to_str())
    for texts in (
        generate_random_texts(500, 30),
        generate_random_texts(2_000, 30),
        EDGE_CASE_TEXTS[1:],
        [""],
    ):
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            encode_with_reference_tokenizer(encoder, text) for text in texts
        ]


def test_rejects_unsupported_tokenizers(tmp_path, word_encoder):
    Tokenizer(models.BPE({"r": 0, " ": 1, "r ": 2}, [("r", " ")])).save(
        str(tmp_path / "merging.json")
    )
    with pytest.raises(ValueError, match="does not split"):
        TextEncoder.load(tmp_path / "merging.json")
    with pytest.raises(ValueError, match="byte-level"):
        ChunkedBpe(word_encoder)


def test_content_defined_chunking_is_stable_across_offsets():
    passage = generate_text(0, 2_000)
    chunks = chunk_by_content(pa.array([passage]), 128).texts().to_pylist()
    shifted_chunks = (
        chunk_by_content(
            pa.array(
                [
                    generate_text(1, 50),
                    generate_text(2, 33) + passage + generate_text(3, 9),
                ]
            ),
            128,
        )
        .texts()
        .to_pylist()
    )
    assert (
        "".join(chunks) == passage
        and len(chunks) > 50
        and len(set(chunks) - set(shifted_chunks)) <= 3
    )


@pytest.mark.parametrize(("chunk_bytes", "margin"), [(32, 0), (512, 1)])
def test_chunked_encoding_matches_full_text_encoding(
    spark, odd_docs, byte_encoder, chunk_bytes, margin
):
    overlapping_texts = [
        generate_text(seed, seed) + generate_text(0, 400) + generate_text(seed, 5)
        for seed in range(30)
    ]
    extra_rows = list(
        enumerate(overlapping_texts + 2 * generate_random_texts(100, 900), start=100)
    )
    docs = odd_docs.unionByName(
        create_documents_df(spark, extra_rows), allowMissingColumns=True
    )
    codec = ChunkedBpe(byte_encoder, chunk_bytes, margin)
    encoded_df = codec.encode(docs)
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert encoded_df.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        EDGE_CASE_ROWS + extra_rows
    )
    assert all(
        row.ids == encode_with_reference_tokenizer(byte_encoder, row.text)
        and row.decoded == (row.text or "")
        for row in rows
    )


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, byte_encoder, no_docs):
    codec = ChunkedBpe(byte_encoder)
    ids = [
        *encode_with_reference_tokenizer(byte_encoder, "a漢")[:-1],
        50_256,
        99_999,
        64,
    ]
    assert spark.range(1).select(codec.decode(lit(ids))).first()[
        0
    ] == byte_encoder.tokenizer.decode(ids, False)
    assert codec.encode(no_docs).collect() == []


def test_decode_treats_nulls_as_empty_and_does_not_inline_vocabulary_in_plan(
    spark, byte_encoder
):
    ids_df = create_small_dataframe(
        spark, enumerate([None, [], [None, -1, 64]]), "place int, ids array<int>"
    )
    decoded_df = ids_df.select("place", ChunkedBpe(byte_encoder).decode("ids"))
    assert [text for _, text in sorted(decoded_df.collect())] == [
        "",
        "",
        byte_encoder.tokenizer.decode([64]),
    ]
    assert len(get_physical_plan(decoded_df)) < 2_000
