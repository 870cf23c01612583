"""Tokenize documents and split the token ids into pieces that each fit one training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from bookwatch.llm.batches import SLICE_BYTES, limit_batches, slice_batch, split_words
from bookwatch.llm.corpus import normalize_text

ID_TYPE = np.dtype("<u4")
"""Token ids are serialized as little-endian unsigned 32-bit integers."""

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_PROBE = " A  word's\tend,\n12 Wörter !"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: Path, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split only if it exceeds `max_tokens`.

    The output has `PIECE_SCHEMA`; other columns are ignored. `start` is the token offset within
    the document. Null or empty text yields only `eos_id`, and duplicate rows yield duplicate
    pieces. `tokenizer_path` is read on the driver and its contents are broadcast to the executors.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def split_document(doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        data = ids.astype(ID_TYPE, copy=False).tobytes() + eos_bytes
        item_size = ID_TYPE.itemsize
        for piece_index, start in enumerate(range(0, len(ids) + 1, max_tokens)):
            piece_bytes = data[start * item_size : (start + max_tokens) * item_size]
            yield doc_id, piece_index, start, len(piece_bytes) // item_size, piece_bytes

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for encoded in _get_cached_encoder(broadcast_state.value).encode(
                batch["text"]
            ):
                rows = [
                    row for ids in encoded for row in split_document(next(doc_ids), ids)
                ]
                columns = [pa.array(*args) for args in zip(zip(*rows), _PIECE_TYPES)]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )

    limit_batches(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("bigint"), normalize_text("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _get_cached_encoder(state: dict) -> Encoder:
    """Return the worker's encoder, cached on the broadcast value so tasks reuse its word cache."""
    if "encoder" not in state:
        state["encoder"] = Encoder(state["definition"])
    return state["encoder"]


class Encoder:
    """Batch encoder that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [token for word in _PROBE.split() for token in self._ids(word)]
        self._drops_space = per_word_ids == self._ids(_PROBE)
        self._id_type = np.min_scalar_type(
            max(self._tokenizer.get_vocab().values(), default=0)
        )
        self._words = pa.array([], pa.string())
        self._spellings = pa.array([], pa.list_(pa.from_numpy_dtype(self._id_type)))
        self._met_again = np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> Iterator[list[np.ndarray]]:
        """Yield the token ids of each text in input order, in batches of bounded size."""
        for chunk in slice_batch(texts, 2 * SLICE_BYTES):
            if self._drops_space:
                yield self._word_by_word(texts[chunk])
            else:
                yield [
                    np.array(self._ids(text), ID_TYPE)
                    for text in texts[chunk].to_pylist()
                ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        """Evict words that have had no cache hits since the last eviction."""
        self._words = self._words.filter(self._met_again)
        self._spellings = self._spellings.filter(self._met_again)
        self._met_again = np.zeros(len(self._words), bool)

    def _word_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        text_indices, words = split_words(texts)
        cache_indices = self._learn(words.dictionary.cast(pa.string()))
        encoded = self._spellings.take(cache_indices[words.indices.to_numpy()])
        bounds = encoded.offsets.to_numpy()[
            np.searchsorted(text_indices, np.arange(len(texts) + 1))
        ]
        return np.split(encoded.values.to_numpy(), bounds)[1:-1]

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct `words`, encoding and caching any misses."""
        if self._words.nbytes + self._spellings.nbytes > _REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        self._met_again |= word_indices >= 0
        if len(new_words := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._spellings = pa.concat_arrays(
                [self._spellings, self._spell(new_words)]
            )
            self._met_again = np.pad(self._met_again, (0, len(new_words)))
        return cache_indices

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids by encoding joined words and splitting on token offsets."""
        ids, counts = [], [[0]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                " ".join(batch.to_pylist()), add_special_tokens=False
            )
            ends = np.cumsum(pc.utf8_length(batch).to_numpy() + 1)
            word_indices = np.searchsorted(
                ends, [pos for pos, _ in encoded.offsets], side="right"
            )
            ids.append(np.array(encoded.ids, self._id_type))
            counts.append(np.bincount(word_indices, minlength=len(batch)))
        offsets = np.concatenate(counts).cumsum().astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))
