"""Tests for tokenization and sequence packing, using reference implementations and round trips."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from math import ceil
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bookwatch.llm import tokens
from bookwatch.llm.corpus import read_table
from bookwatch.llm.packing import assemble_sequences, pack_pieces, plan_packing
from bookwatch.llm.queries import TOKENIZER, packed_pieces
from bookwatch.llm.tokens import ID_TYPE, Encoder, tokenize_and_split, tokenizer_file
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.market import create_df, collect_sorted_tuples


def reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = np.array(ids[start : start + capacity], ID_TYPE)
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def reference_bin_loads(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop()])
        if best_fit := max(
            (n for n in large_lengths if n + bins[-1][0] <= capacity), default=0
        ):
            large_lengths.remove(best_fit)
            bins[-1].append(best_fit)
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return sorted(map(sum, bins))


def validate_bin_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_histogram_plan_matches_per_chunk_packing(lengths):
    placements = [
        (
            p.first + n // p.per_sequence,
            p.offset + n % p.per_sequence * p.length,
            p.length,
        )
        for p in plan_packing(Counter(lengths), 30)
        for n in range(p.count)
    ]
    assert sorted(placement[2] for placement in placements) == sorted(lengths)
    assert validate_bin_loads(placements) == reference_bin_loads(lengths, 30)


def test_plan_size_is_bounded_for_large_corpus():
    rng = Random(1)
    counts = {length: rng.randrange(1, 10**9) for length in range(1, 4097)}
    assert len(plan_packing(counts, 4096)) < 10 * 4096


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_chunks_match_reference_token_ids(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> e \N{COMBINING ACUTE ACCENT}",
        "a " * 63,
        "a " * 64,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "piece", "length", "ids")
    chunks_df = tokenize_and_split(docs, tokenizer_file(name), 64, 1)
    assert collect_sorted_tuples(chunks_df) == sorted(
        reference_chunks(enumerate(texts), name, 64)
    )


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = tokenizer_file(TOKENIZER).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


EDGE_CASE_CHARS = st.sampled_from(
    " \n\t'sEİΣ1.\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\N{EN QUAD}"
)


@settings(database=None, deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.text(EDGE_CASE_CHARS | st.characters(codec="utf-8")), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        ids.tolist() for batch in encoder.encode(pa.array(texts)) for ids in batch
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_retains_frequent_words_and_evicts_rare_words(encoders, monkeypatch):
    tokenizer = encoders[1]
    shared_state = {"definition": encoders[1].to_str()}
    encoder = tokens._get_cached_encoder(shared_state)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 1000)
    monkeypatch.setattr(encoder, "_spell", Mock(wraps=encoder._spell))
    for batch in range(30):
        text = " ".join(["recurring", *(f"rare{batch}x{n}" for n in range(10))])
        ((ids,),) = tokens._get_cached_encoder(shared_state).encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    cache_misses = [
        word
        for call in encoder._spell.call_args_list
        for word in call.args[0].to_pylist()
    ]
    assert cache_misses.count("recurring") == 1 and len(encoder._words) < 100


def test_packing_round_trips_all_chunks_of_duplicate_rows(spark):
    rng = Random(2)
    docs = documents(
        spark, [None, *(generate_prose(rng, rng.randint(1, 60)) for _ in range(80))]
    )
    chunks_df = tokenize_and_split(docs.union(docs), tokenizer_file(TOKENIZER), 100, 1)
    packed_df = pack_pieces(
        with_conflicting_columns(chunks_df, "offset", "lot", "row", "number"), 100
    )
    unpacked = [
        (doc_id, chunk.tobytes())
        for row in assemble_sequences(packed_df).collect()
        for doc_id, chunk in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, ID_TYPE), row.offsets[1:])
        )
    ]
    assert sorted(unpacked) == collect_sorted_tuples(chunks_df.select("doc_id", "ids"))


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    chunks_df = tokenize_and_split(
        documents(spark, []), tokenizer_file(TOKENIZER), 8, 1
    )
    assert pack_pieces(chunks_df, 8).collect() == []
    with pytest.raises(ValueError, match="length"):
        pack_pieces(create_df(spark, "length bigint", [(9,)]), 8)


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, corpus):
    packed_rows = packed_pieces(spark, corpus).collect()
    texts = read_table(spark, corpus, "documents").select("doc_id", "text").collect()
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in reference_chunks(texts, TOKENIZER, 4096)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    loads = validate_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert loads[-1] <= 4096 and len(loads) <= ceil(sum(loads) / 4096) + 1
