from collections import Counter

import numpy as np

from fitloom.llm.packing import FillLevelIndex, pack_documents, assemble_sequences
from tests.helpers import to_pandas
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text


def test_each_placement_minimizes_sum_of_squared_level_counts():
    def sum_squared_counts(fill_levels: list[int]) -> int:
        return sum(
            count**2 for level, count in Counter(fill_levels).items() if 0 < level < 20
        )

    index, fill_levels = FillLevelIndex(20), []
    for size in np.random.default_rng(0).integers(1, 21, 300).tolist():
        fill_levels += [0] * (0 not in fill_levels)
        candidates = [
            [*fill_levels[:i], level + size, *fill_levels[i + 1 :]]
            for i, level in enumerate(fill_levels)
            if level + size <= 20
        ]
        window, offset = index.place(size)
        assert fill_levels[window] == offset
        fill_levels[window] += size
        assert max(fill_levels) <= 20 and sum_squared_counts(fill_levels) == min(
            map(sum_squared_counts, candidates)
        )


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    odd_docs, byte_encoder
):
    pieces = pack_documents(
        odd_docs,
        byte_encoder,
        end_id=1,
        capacity=256,
        lane_tokens=80_000,
        fill_gaps=False,
    )
    rows, expected = pieces.collect(), Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array(
            [
                *byte_encoder.tokenizer.encode(
                    text or "", add_special_tokens=False
                ).ids,
                1,
            ],
            "<u4",
        )
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 256].tobytes())
            for start in range(0, len(ids), 256)
        )
    assert (
        Counter((row.doc_id, row.start, row.doc_tokens, bytes(row.ids)) for row in rows)
        == expected
    )

    for sequence in assemble_sequences(pieces, pad_id=9, capacity=256).collect():
        sequence_pieces = sorted(
            (row.offset, row.length, row.ids)
            for row in rows
            if row.sequence_id == sequence.sequence_id
        )
        offsets, lengths, ids = zip(*sequence_pieces)
        assert (
            sequence.offsets == list(offsets) == np.cumsum([0, *lengths[:-1]]).tolist()
        )
        assert sequence.ids == b"".join(ids) + b"\x09\0\0\0" * (256 - sequence.n_tokens)

    repartitioned = pack_documents(
        odd_docs.repartition(11),
        byte_encoder,
        1,
        capacity=256,
        lane_tokens=80_000,
        fill_gaps=False,
    )
    assert repartitioned.collect() == rows


def test_documents_are_split_to_fill_gaps_only_at_window_limit():
    sizes = np.random.default_rng(1).integers(1, 200, 500).tolist()
    unbounded, bounded, n_split = (
        FillLevelIndex(200),
        FillLevelIndex(200, max_windows := -(-sum(sizes) // 200)),
        0,
    )
    for size in sizes:
        is_at_limit = bounded.windows == max_windows
        pieces = list(bounded.place_document(size))
        assert is_at_limit or pieces == [(0, size, *unbounded.place(size))]
        n_split += len(pieces) > 1
    assert bounded.windows == max_windows and 0 < n_split < len(sizes) / 10


def test_gap_filling_preserves_tokens_and_spreads_duplicates_across_shards(
    spark, byte_encoder
):
    texts = {
        doc_id: generate_text(doc_id, 5 + doc_id % 90) for doc_id in range(400)
    } | {-1: generate_text(0, 50), None: None}
    docs = create_documents_df(spark, [*texts.items(), *[(-1, texts[-1])] * 199])
    packed_dfs = (
        pack_documents(df, byte_encoder, 1, capacity=256, lane_tokens=50_000)
        for df in (docs, docs.repartition(3))
    )
    pieces, repartitioned = (
        to_pandas(df.fillna({"doc_id": -2}), "sequence_id", "offset")
        for df in packed_dfs
    )
    assert pieces.equals(repartitioned)
    assert (
        pieces.offset == pieces.groupby("sequence_id").length.cumsum() - pieces.length
    ).all()

    expected, actual = Counter(), Counter()
    for doc_id, text in texts.items():
        ids = [
            *byte_encoder.tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        n_copies = 200 if doc_id == -1 else 1
        expected.update(
            {
                (-2 if doc_id is None else doc_id, *pair): n_copies
                for pair in enumerate(ids)
            }
        )
    for piece in pieces.itertuples():
        actual.update(
            (piece.doc_id, *pair)
            for pair in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        )
    assert actual == expected and (pieces.offset + pieces.length).max() == 256

    shards = pieces.groupby(pieces.sequence_id % 4)
    assert (256 * shards.sequence_id.nunique() - shards.length.sum()).max() < 256
    assert shards.length.sum().max() < 0.32 * pieces.length.sum()


def test_empty_input_produces_no_pieces(no_docs, byte_encoder):
    assert pack_documents(no_docs, byte_encoder, end_id=1).collect() == []
