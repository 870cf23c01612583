"""Tests for detecting plaintext and encoded secrets. All credentials are fake test data."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from itertools import product
from random import Random
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from bookwatch.llm import secret_scan
from bookwatch.llm.corpus import read_table
from bookwatch.llm.layers import Layer
from bookwatch.llm.queries import secret_spans
from bookwatch.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.market import collect_sorted_tuples

SCANNER = SecretScanner()
SECRET = "password=Made-Up-Value-1"


def encode_base64(data):
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "entity": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "hex": lambda text: text.encode().hex().upper(),
    "base64": lambda text: encode_base64(text.encode()),
    "base64>gzip": lambda text: base64.urlsafe_b64encode(
        gzip.compress(text.encode(), mtime=0)
    ).decode(),
    "base64>zlib": lambda text: encode_base64(zlib.compress(text.encode())),
    "base64>zstd": lambda text: encode_base64(zstandard.compress(text.encode())),
    "base64>xz>bzip2": lambda text: encode_base64(
        lzma.compress(bz2.compress(text.encode()))
    ),
}


def reference_spans(text):
    key_pattern = "password|passwd|secret|token|api_?key"
    assign_pattern = rf"""({key_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m, "assign")
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        (m, "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [(m, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [
        (kind, *m.span())
        for m, kind in sorted(matches, key=lambda pair: pair[0].start())
    ]


TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "secret",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "0123456789",
    "abc",
    "é",
    "%3D",
    "\n",
]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_plaintext_spans_match_reference_patterns(text):
    spans = SCANNER.spans(text)
    assert [span[:3] for span in spans if not span[3]] == reference_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


def test_double_encoded_secrets_map_to_source_offsets():
    for outer, inner in product(ENCODERS, repeat=2):
        encoded = ENCODERS[outer](ENCODERS[inner](SECRET))
        text = f"\N{HERB} see {encoded} here"
        assert ("assign", 6, 6 + len(encoded), f"{outer}>{inner}") in SCANNER.spans(
            text
        )
        assert SCANNER.redact(text) == "\N{HERB} see [REDACTED] here"


@pytest.mark.parametrize("module", [gzip, zlib, bz2, lzma, zstandard])
def test_scans_all_members_of_concatenated_archives(module):
    concatenated = module.compress(b"Nothing to see here. ") + module.compress(
        SECRET.encode()
    )
    for padding in (b"", b"\0" * 8, b"not compressed"):
        assert (
            SCANNER.redact(f"see {encode_base64(concatenated + padding)} here")
            == "see [REDACTED] here"
        )


@pytest.mark.parametrize("module", [gzip, zlib, bz2, lzma])
def test_redacts_secret_in_archive_with_invalid_checksum(module):
    # Deliberately corrupt the archive trailer.
    corrupted = bytearray(
        module.compress(f"{'filler ' * 30}{SECRET} and more".encode())
    )
    corrupted[-3] ^= 0xFF
    assert SCANNER.redact(encode_base64(corrupted)) == "[REDACTED]"


def test_decompresses_url_encoded_payload():
    payload = quote(gzip.compress(f"{'filler ' * 30}{SECRET}".encode(), mtime=0))
    assert (
        SCANNER.redact(f"see /get?state={payload}&page=2")
        == "see /get?state=[REDACTED]&page=2"
    )


def test_decodes_base64_across_escaped_line_breaks():
    lines = base64.encodebytes(f"{'filler ' * 7}{SECRET}".encode()).decode().split()
    assert (
        SCANNER.redact('{"body": "' + "\\r\\n".join(lines) + '"}')
        == '{"body": "[REDACTED]"}'
    )


def test_redacts_only_the_secret_in_long_text_with_nested_escapes():
    nested_escapes = (
        f"%{'25' * 10}41 &{'amp;' * 12}lt; " + "\\" * 64 + "n \N{FULLWIDTH EQUALS SIGN}"
    )
    text = f"{'word ' * 20_000}{nested_escapes}{' word' * 100} "
    assert SCANNER.redact(f"{text}token%3Dabc123") == f"{text}[REDACTED]"


def test_windowed_decoding_matches_full_text_decoding(monkeypatch):
    rng = Random(3)
    parts = [
        encode(part)
        for encode in ENCODERS.values()
        for part in (SECRET, "token", "=", "abc123")
    ]
    parts += ["token", "=", "abc123", "word " * 25, "word " * 120, "word " * 400] * 6
    texts = [" ".join(rng.choices(parts, k=12)) for _ in range(150)]
    redacted = [SCANNER.redact(text) for text in texts]
    monkeypatch.setattr("bookwatch.llm.layers.CONTEXT", 10**6)
    assert redacted == [SCANNER.redact(text) for text in texts] != texts


def test_decoding_depth_is_unlimited():
    text = SECRET
    for _ in range(12):
        text = quote(encode_base64(text.encode()), safe="")
    assert any(layers.count("base64") == 12 for *_, layers in SCANNER.spans(text))


@pytest.mark.parametrize(
    "hidden",
    [
        "token%25253Dabc123",
        "token+%3D+%22abc123",
        "to\N{ZERO WIDTH SPACE}ken\N{FULLWIDTH EQUALS SIGN}abc123",
        'token\\": \\"abc123',
        f"org/x/{encode_base64(SECRET.encode())}",
        encode_base64(SECRET.encode("utf-16")),
        base64.encodebytes(f"{'filler ' * 7}{SECRET}".encode()).decode().strip(),
    ],
)
def test_redacts_partially_escaped_misaligned_and_line_wrapped_secrets(hidden):
    assert SCANNER.redact(f"é%C3%A9 {hidden} end") == "é%C3%A9 [REDACTED] end"


def test_ignores_encoded_text_without_secrets():
    for encode in ENCODERS.values():
        assert SCANNER.spans(f"see {encode('only an innocent note')} at 50%") == []


def test_scans_large_binary_attachment_without_false_positives():
    attachment = Random(1).randbytes(1_000_000)
    assert (
        SecretScanner(max_unpacked=0).spans(f"a%20b &amp; {encode_base64(attachment)}")
        == []
    )
    assert (
        SCANNER.redact(encode_base64(attachment + f" {SECRET} ".encode()))
        == "[REDACTED]"
    )


def test_unrelated_escapes_do_not_duplicate_plaintext_matches():
    assert SCANNER.spans(f"a%20b &amp; {SECRET}") == [
        ("assign", 12, 12 + len(SECRET), "")
    ]


def test_cyclic_decoding_terminates(monkeypatch):
    def yield_reversed_layer(text, _):
        yield Layer(
            "mirror",
            text[::-1],
            lambda start, end: (len(text) - end, len(text) - start),
        )

    monkeypatch.setattr(secret_scan, "inner_layers", yield_reversed_layer)
    assert SCANNER.spans(f"{SECRET} x"[::-1]) == [
        ("assign", 2, 2 + len(SECRET), "mirror")
    ]


def test_decompression_bomb_is_reported_as_unscanned():
    bomb = encode_base64(bz2.compress(b"z" * 5_000_000))
    assert SecretScanner(max_unpacked=10_000).spans(f"a {bomb}") == [
        ("unscanned", 2, 2 + len(bomb), "base64>bzip2")
    ]


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS[:6], f"{EDGE_CASE_TEXTS[-1]} token: {'0f' * 12}"]
    docs_df = with_conflicting_columns(documents(spark, texts), "secrets", "kind")
    kinds = collect_sorted_tuples(
        find_secrets(docs_df.union(docs_df)).select("doc_id", "secrets.kind")
    )
    assert (
        kinds[::2]
        == kinds[1::2]
        == [*((n, []) for n in range(6)), (6, ["assign", "hex"])]
    )
    expected_texts = [*EDGE_CASE_TEXTS[:6], f"{EDGE_CASE_TEXTS[-1]} [REDACTED]"]
    assert collect_by_id(redact_secrets(docs_df), "text") == dict(
        enumerate(expected_texts)
    )
    assert find_secrets(docs_df.limit(0)).collect() == []


def test_redacts_secret_in_text_with_invalid_utf8(spark):
    docs_df = spark.range(1).selectExpr(f"concat(string(x'ff20'), '{SECRET}') as text")
    assert collect_sorted_tuples(redact_secrets(docs_df)) == [
        ("\N{REPLACEMENT CHARACTER} [REDACTED]",)
    ]


def test_sample_corpus_spans_match_reference_patterns(spark, corpus):
    texts = collect_by_id(read_table(spark, corpus, "documents"), "text")
    rows = secret_spans(spark, corpus).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
