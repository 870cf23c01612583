"""Detect and redact credentials, including those inside nested encodings.

Each text is decoded breadth-first. A layer is scanned, and its decoded contents (URL and Unicode
escapes, base64, hexadecimal and compressed data) are queued, until no new layers remain.
Findings are mapped back through the layers to spans of the original text. Documents are
processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, concat_ws, transform

from bookwatch.functions.columns import as_column
from bookwatch.llm.batches import map_text_batches
from bookwatch.llm.layers import Layer, inner_layers

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
"""The regex for each kind of secret, and the minimum length of its last capture group."""

UNSCANNED = "unscanned"
"""Span kind for content that exceeds the decoded size limit and so can't be considered clean."""

MAX_DECOMPRESSED_BYTES = 32 << 20
"""Decoded size limit per document, in characters, in addition to 64 times its own length."""

PLACEHOLDER = "[REDACTED]"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, layers: string>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "layers": pa.string(),
        }
    )
)

Span = tuple[str, int, int, str]
"""Kind, start and end offsets in code points, and encoding chain, e.g. 'url>base64>gzip'."""


class SecretScanner:
    """Scans entire texts for `patterns`. Null text is treated as empty."""

    def __init__(
        self,
        patterns: Mapping[str, tuple[str, int]] = PATTERNS,
        max_unpacked: int = MAX_DECOMPRESSED_BYTES,
    ):
        self._patterns = [
            (kind, re.compile(p), min_len) for kind, (p, min_len) in patterns.items()
        ]
        self._rank = {kind: rank for rank, kind in enumerate([*patterns, UNSCANNED])}
        self._max_unpacked = max_unpacked

    def spans(self, text: str) -> list[Span]:
        """Return all findings, sorted by start and then kind. Plaintext findings have no layers."""
        findings: dict[tuple[str, int, int], str] = {}
        for path in self._layers(text):
            content = path[-1].text if path else text
            for kind, start, end in self._matches(content):
                layers = ">".join(layer.encoding for layer in path)
                findings.setdefault(
                    (kind, *_map_to_source_span(path, start, end)), layers
                )
        spans = [(*span, layers) for span, layers in findings.items()]
        return sorted(spans, key=lambda span: (span[1], self._rank[span[0]], span[2]))

    def redact(self, text: str, placeholder: str = PLACEHOLDER) -> str:
        """Replace each finding in `text` with `placeholder`, merging overlapping spans."""
        clean_segments, cursor = [], 0
        for _, start, end, _ in self.spans(text):
            if start >= cursor:
                clean_segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return placeholder.join([*clean_segments, text[cursor:]])

    def _matches(self, text: str | None) -> Iterator[tuple[str, int, int]]:
        if text is None:
            yield UNSCANNED, 0, 1
            return
        for kind, pattern, min_len in self._patterns:
            for match in pattern.finditer(text):
                if len(match[pattern.groups]) >= min_len:
                    yield kind, *match.span()

    def _layers(self, text: str) -> Iterator[tuple[Layer, ...]]:
        """Yield the decoding path of the text and of each nested layer, breadth-first.

        Layers are deduplicated by content and source span. This breaks cycles and avoids
        rescanning content when independent escapes can be decoded in different orders.
        """
        size_budget = self._max_unpacked + 64 * len(text)
        seen = {(_digest(text), (0, len(text)))}
        queue: deque[tuple[str, tuple[Layer, ...]]] = deque([(text, ())])
        while queue:
            content, path = queue.popleft()
            yield path
            for layer in inner_layers(content, size_budget):
                if layer.text is None:
                    yield (*path, layer)
                elif layer.text:
                    key = _digest(layer.text), _map_to_source_span(
                        (*path, layer), 0, len(layer.text)
                    )
                    if key in seen:
                        continue
                    size_budget -= len(layer.text)
                    if size_budget < 0:
                        yield (
                            Layer(layer.encoding, None, lambda *_, span=key[1]: span),
                        )
                    else:
                        seen.add(key)
                        queue.append((layer.text, (*path, layer)))


def _digest(text: str) -> bytes:
    return xxhash.xxh3_128_digest(text.encode(errors="surrogatepass"))


def _map_to_source_span(
    path: tuple[Layer, ...], start: int, end: int
) -> tuple[int, int]:
    for layer in reversed(path):
        start, end = layer.locate(start, end)
    return start, end


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a `secrets` column holding an array of spans, replacing any column of that name."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(scanner.spans, texts.to_pylist()), _ARROW_SPANS_TYPE)

    return docs.withColumn("secrets", map_text_batches(scan_batch, _SPANS_TYPE, "text"))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Redact all findings in `text`. No rows are dropped; clean and null texts are unchanged."""

    def redact(texts: pa.Array) -> pa.Array:
        pairs = (
            (text, scanner.redact(text, placeholder)) for text in texts.to_pylist()
        )
        return pa.array(
            (None if new == old else new for old, new in pairs), pa.string()
        )

    return docs.withColumn(
        "text", coalesce(map_text_batches(redact, "string", "text"), "text")
    )


def format_spans(spans: Column | str) -> Column:
    """Format an array of spans as a string, e.g. 'assign:4:20,hex:31:63'."""
    entries = transform(
        as_column(spans),
        lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    return array_join(entries, ",")
