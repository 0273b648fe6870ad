import os
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanlake.llm import queries
from loanlake.llm.packing import pack_pieces, assemble_sequences, pack_by_sum_of_squares
from loanlake.llm.tokens import Encoder, tokenize_into_pieces
from tests.llm.corpus import (
    make_df,
    sort_rows,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    read_stored_rows,
    with_conflicting_columns,
)


def get_tokenizer_path(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def build_reference_chunks(rows, tokenizer_path, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_idx, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            yield doc_id, chunk_idx, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def get_sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that it has no gaps or overlaps."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    return list(end_offsets.values())


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def score_placement(gaps, sequence, length):
        new_gaps = [
            *gaps[:sequence],
            [*gaps, 12][sequence] - length,
            *gaps[sequence + 1 :],
        ]
        return (
            sum(count**2 for gap, count in Counter(new_gaps).items() if gap),
            new_gaps,
        )

    gaps = []
    for length, sequence, offset in zip(
        lengths, *pack_by_sum_of_squares(np.array(lengths, int), 12)
    ):
        candidates = [i for i, gap in enumerate(gaps) if gap >= length] or [len(gaps)]
        assert sequence in candidates and offset == 12 - [*gaps, 12][sequence]
        min_cost = min(score_placement(gaps, i, length)[0] for i in candidates)
        actual_cost, gaps = score_placement(gaps, sequence, length)
        assert actual_cost == min_cost


def test_query_packs_all_tokens_with_high_utilization(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(data_dir, "documents")
    ]
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in build_reference_chunks(docs, get_tokenizer_path(), 4096)
    ]
    packed_rows = queries.sequence_packing(spark, data_dir).collect()
    lengths = get_sequence_lengths(packed_rows)
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    texts = [
        None,
        "",
        " \n",
        "It's  ΟΔΟΣ\tİ é ́x\xa0y\x1cz 1.5",
        "a<|endoftext|> b",
        generate_text(0, 30_000),
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, texts), get_tokenizer_path(name), 1, 4096
    )
    assert collect_sorted_rows(pieces_df) == list(
        build_reference_chunks(enumerate(texts), get_tokenizer_path(name), 4096)
    )


def test_packing_round_trips_edge_case_rows(spark):
    rows = [(i, generate_text(i, i % 23)) for i in range(200)]
    rows += [(None, "a " * 31), *[(7, "a " * 32)] * 2]
    pieces_df = tokenize_into_pieces(make_df(spark, rows), get_tokenizer_path(), 1, 32)
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), 32, pieces_per_shard=100
    )
    assert max(get_sequence_lengths(packed_df.collect())) == 32
    assert set(collect_sorted_rows(packed_df, "row")) == {("mine",)}
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 32])
    ]
    expected = [
        (row[0], row[4])
        for row in build_reference_chunks(rows, get_tokenizer_path(), 32)
    ]
    assert sort_rows(unpacked) == sort_rows(expected)


def test_pieces_with_invalid_length_get_null_offset(spark):
    pieces_df = make_df(
        spark,
        [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)],
        "doc_id long, piece int, length int",
    )
    assert collect_sorted_rows(pack_pieces(pieces_df, 8), "doc_id", "offset") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_plan(make_df(spark, [])).collect() == []


def test_encoder_batches_uncached_words_into_one_tokenizer_call():
    encoder = Encoder(Tokenizer.from_file(get_tokenizer_path()).to_str())
    calls = []
    for text in [
        "~ a~b ~~ \xa0 c",
        "\xa0 ~",
        "\xa0 \u0301x <|endoftext|>'s 's",
        "",
        "one",
    ]:
        (expected,) = build_reference_chunks([(0, text)], get_tokenizer_path(), 4096)
        assert encoder.encode(text.encode()) == expected[4][:-4]

    encode_uncached = encoder._whole
    text = " ".join(f"Word{i}," for i in range(500)).encode()
    encoder._whole = lambda words: calls.append(words) or encode_uncached(words)
    assert encoder.encode(text) == encoder.encode(text) == encode_uncached(text)
    assert len(calls) == 1
