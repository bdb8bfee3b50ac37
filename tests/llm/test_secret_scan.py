"""All credentials in this module are synthetic test data."""

import base64
import bz2
import gzip
import hashlib
import io
import itertools
import json
import lzma
import re
import zipfile
import zlib
from urllib.parse import quote_plus

import pytest
import zstandard

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    prose,
    read_table_rows,
)
from triloom.llm import queries, secret_scan
from triloom.llm.encoded_layers import Layer
from triloom.llm.secret_scan import UNSCANNED, find_secrets, redact_secrets, scan_text

SECRET = "password=made-up.Value1"
ACCESS_KEY = "AKIA" + "MADEUP01" * 2


def make_base64_encoder(transform):
    return lambda text: base64.b64encode(transform(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "references": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "base64": make_base64_encoder(bytes),
    "gzip": make_base64_encoder(gzip.compress),
    "zlib": make_base64_encoder(zlib.compress),
    "bare deflate": make_base64_encoder(
        lambda data: zlib.compress(data, wbits=-zlib.MAX_WBITS)
    ),
    "bzip2": make_base64_encoder(bz2.compress),
    "xz": make_base64_encoder(lzma.compress),
    "zstd": make_base64_encoder(zstandard.compress),
    "utf-16": make_base64_encoder(lambda data: data.decode().encode("utf-16-le")),
    "gzip in a url": lambda text: "".join(
        f"%{byte:02x}" for byte in gzip.compress(text.encode())
    ),
}


def wrap_lines(encoded, width, line_break):
    return line_break.join(
        encoded[offset : offset + width] for offset in range(0, len(encoded), width)
    )


def reference_plaintext_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) > 5
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) > 19
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) > 23
        ],
    }
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, kind in enumerate(matches)
        for match in matches[kind]
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.mark.parametrize(
    "text",
    [
        f"\U0001f600\u00e9 API_KEY' : \"{'ab12' * 6}\" and {ACCESS_KEY}, not {ACCESS_KEY[:-1]}",
        "secret: token: abcdefg, token=12345, passwd=123456",
        "\u017fecret=abcdefgh to\u212aen=abcdefgh " + "f" * 23,
    ],
)
def test_plaintext_findings_match_reference(text):
    assert [finding[:3] for finding in scan_text(text)] == reference_plaintext_spans(
        text
    )


@pytest.mark.parametrize(
    "inner, outer", list(itertools.product(ENCODERS, [None, *ENCODERS]))
)
def test_secret_in_nested_encodings_maps_to_encoded_span(inner, outer):
    encoded = ENCODERS.get(outer, str)(ENCODERS[inner](SECRET))
    findings = scan_text(f"\u00e9 see {encoded} there")
    assert ("assign", 6, 6 + len(encoded)) in [finding[:3] for finding in findings]


def test_encoding_depth_is_unlimited():
    encoded = SECRET
    for _ in range(40):
        encoded = ENCODERS["zlib"](encoded)
    assert scan_text(encoded)[0].encodings == ["base64", "zlib"] * 40


def test_spans_cover_only_the_secret_within_a_layer():
    url = "https://example.org/?q=caf%C3%A9&token%3Dmade%2Dup123&x=%20"
    assert [url[start:end] for _, start, end, _ in scan_text(url)] == [
        "token%3Dmade%2Dup123"
    ]
    blob = (
        "files/v1/"
        + base64.b64encode(
            f"\u00e9\u00e9\u00e9{ACCESS_KEY}7, and more".encode()
        ).decode()
    )
    assert [
        base64.b64decode(blob[start:end]) for _, start, end, _ in scan_text(blob)
    ] == [f"{ACCESS_KEY}7".encode()]


def test_detects_line_wrapped_and_unicode_obfuscated_secrets():
    mime_body = base64.encodebytes(f"{'x ' * 25}{ACCESS_KEY} end".encode()).decode()
    assert [finding.kind for finding in scan_text(mime_body)] == ["access"]
    assert scan_text("to\u200bken\uff1dabcdef") == [("assign", 0, 13, ["unicode"])]


@pytest.mark.parametrize(
    "text, covered",
    [
        ("q=" + quote_plus('my token = "made-up" here'), "token+%3D+%22made-up"),
        ("q=token%3Dmade+up&x", "token%3Dmade+up"),
        (json.dumps(json.dumps({"token": "made-up"})), r"token\": \"made-up"),
        (
            json.dumps(json.dumps(json.dumps({"token": "made-up"}))),
            r"token\\\": \\\"made-up",
        ),
        (json.dumps("a \U0001d42doken=made-up b"), r"\ud835\udc2doken=made-up"),
    ],
)
def test_decodes_form_encoding_and_nested_json(text, covered):
    assert [text[start:end] for _, start, end, _ in scan_text(text)] == [covered]


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]
)
def test_scans_every_zip_member(method):
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, content in {
            "notes": "nothing",
            "settings": SECRET,
            "keys": ACCESS_KEY,
        }.items():
            archive.writestr(
                zipfile.ZipInfo(name), f"{'padding ' * 9}{content}\n", method
            )
    assert [
        finding.kind
        for finding in scan_text(base64.b64encode(zip_buffer.getvalue()).decode())
    ] == ["assign", "access"]


def test_decompresses_stream_after_binary_header():
    encoded = make_base64_encoder(lambda data: bytes(range(6)) + gzip.compress(data))(
        SECRET
    )
    assert scan_text(encoded) == [("assign", 8, len(encoded), ["base64", "gzip"])]


@pytest.mark.parametrize(
    "opening", ["\u0436".encode(), "\u65e5".encode(), bytes(range(128, 160))]
)
def test_raw_deflate_detection_uses_full_content(opening):
    encoded = base64.b64encode(
        zlib.compress(opening * 50_000 + SECRET.encode(), wbits=-zlib.MAX_WBITS)
    ).decode()
    assert scan_text(encoded) == [("assign", 0, len(encoded), ["base64", "deflate"])]
    assert (UNSCANNED, 0, len(encoded), ["base64", "deflate"]) in scan_text(
        encoded, most_bytes=1000
    )


def test_scans_raw_deflate_up_to_corrupt_block():
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    # Deliberately corrupted test data: the second block has an invalid block type.
    corrupted = (
        compressor.compress(SECRET.encode())
        + compressor.flush(zlib.Z_FULL_FLUSH)
        + b"\xff" * 9
    )
    assert [
        finding.kind for finding in scan_text(base64.b64encode(corrupted).decode())
    ] == ["assign"]


@pytest.mark.parametrize("width", [4, 15, 32, 57, 76])
@pytest.mark.parametrize("line_break", ["\n", "\n    ", " \r\n\t"])
def test_joins_wrapped_base64_at_any_width_and_indent(width, line_break):
    for offset in range(0, 60, 3):
        block = wrap_lines(
            ENCODERS["base64"](f"{' ' * offset}{ACCESS_KEY}77777777Z0, more"),
            width,
            line_break,
        )
        text = f"content: |{line_break}{block}\nowner: root"
        decoded_spans = [
            base64.b64decode(text[start:end]).decode()
            for _, start, end, _ in scan_text(text)
        ]
        assert decoded_spans == [f"{ACCESS_KEY}77777777Z0"]
    for name, word_count in itertools.product(
        ["gzip", "bare deflate"], range(200, 206)
    ):
        block = wrap_lines(
            ENCODERS[name](f"{prose(1, word_count)} {SECRET}"), width, line_break
        )
        text = f"see the attachment{line_break}{block}\nowner: root"
        assert [(kind, text[start:end]) for kind, start, end, _ in scan_text(text)] == [
            ("assign", block)
        ]


def test_independent_equal_width_lines_are_decoded_separately():
    line = ENCODERS["bare deflate"](f"{SECRET}23")
    assert "=" not in line
    assert [finding.kind for finding in scan_text(f"{line}\n{line}")] == ["assign"] * 2


@pytest.mark.parametrize("name", ["gzip", "zlib", "bare deflate", "xz"])
def test_truncated_stream_is_reported_as_unscanned(name):
    encoded = ENCODERS[name](prose(1, 400))
    # Deliberately truncated test data.
    assert [finding[:3] for finding in scan_text(encoded[:600])] == [
        (UNSCANNED, 0, 600)
    ]
    for text in (
        quote_plus(encoded),
        json.dumps(wrap_lines(encoded, 400, "\n")),
        wrap_lines(encoded, 400, "\n  "),
    ):
        assert scan_text(text) == []


@pytest.mark.parametrize("name", ["gzip", "bzip2", "xz", "zstd"])
def test_stream_with_unjoinable_lines_is_reported_as_unscanned(name):
    quoted = wrap_lines(ENCODERS[name](f"{prose(1, 400)} {SECRET}"), 40, "\n> ")
    assert [finding[:3] for finding in scan_text(quoted)] == [(UNSCANNED, 0, 40)]


def test_repeated_characters_are_not_reported_as_truncated_streams():
    repetitive_text = " ".join(
        "".join(pair) * 100 for pair in itertools.product("abcdefxyzAXZ01-_", repeat=2)
    )
    assert UNSCANNED not in {finding.kind for finding in scan_text(repetitive_text)}


def test_redacts_base64_wrapped_in_short_lines(spark):
    block = wrap_lines(ENCODERS["gzip"](SECRET), 8, "\n  ")
    assert (
        redact_secrets(documents(spark, [(1, f"data: |\n  {block}\n")]), mask="#")
        .first()
        .text
        == "data: |\n  #\n"
    )


def test_deeply_escaped_secret_span_excludes_rest_of_long_line():
    encoded = f"token {' ' * 500}&{'amp;' * 200}#61; made-up"
    text = f"{LONG_TEXT} {encoded} {LONG_TEXT}"
    assert [(kind, text[start:end]) for kind, start, end, _ in scan_text(text)] == [
        ("assign", encoded)
    ]


@pytest.mark.parametrize("words", range(0, 40, 3))
@pytest.mark.parametrize("space", " \n")
def test_detects_escaped_secrets_at_any_spacing(words, space):
    encoded = "token %3D made-up"
    text = f"{'word ' * words}{encoded}{space}" * 3
    assert [text[start:end] for _, start, end, _ in scan_text(text)] == [encoded] * 3


def test_scan_terminates_on_cyclic_layers(monkeypatch):
    def reverse_layer(layer, most_bytes):
        yield Layer(
            layer.text[::-1],
            "mirror",
            layer,
            lambda start, end: (len(SECRET) - end, len(SECRET) - start),
        )

    monkeypatch.setattr(secret_scan, "unwrap", reverse_layer)
    assert scan_text(SECRET[::-1]) == [("assign", 0, len(SECRET), ["mirror"])]


def test_decompression_bomb_is_reported_as_unscanned():
    bomb = ENCODERS["bzip2"](" " * 10**6 + SECRET)
    assert [finding[:3] for finding in scan_text(bomb, most_bytes=1000)] == [
        (UNSCANNED, 0, len(bomb))
    ]
    assert [finding.kind for finding in scan_text(bomb)] == ["assign"]


def test_benign_and_malformed_encodings_produce_no_findings():
    benign_texts = [
        encode("nothing to see in this sentence") for encode in ENCODERS.values()
    ]
    assert (
        scan_text(
            " ".join(
                [
                    *benign_texts,
                    *(text[:-9] for text in benign_texts),
                    "100%zz \\Uffffffff \\ud800 &#0;",
                ]
            )
        )
        == []
    )


def test_edge_case_rows_are_fully_scanned_and_redacted(spark):
    encoded_secrets = [encode(SECRET) for encode in ENCODERS.values()]
    expected_redactions = {
        f"{LONG_TEXT} {ACCESS_KEY}": f"{LONG_TEXT} #",
        f"a token = {'ab12' * 6} b": "a # b",
    }
    expected_redactions |= {f"a {text} b": "a # b" for text in encoded_secrets}
    rows = EDGE_CASE_ROWS + list(enumerate(expected_redactions))
    docs_df = documents(spark, rows)
    secret_flags = [
        (row.doc_id, bool(row.findings)) for row in find_secrets(docs_df).collect()
    ]
    assert to_multiset(secret_flags) == to_multiset(
        (doc_id, text in expected_redactions) for doc_id, text in rows
    )
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.columns == docs_df.columns
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        (doc_id, expected_redactions.get(text, text)) for doc_id, text in rows
    )
    assert find_secrets(documents(spark, [])).collect() == []


def test_job_matches_reference(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = reference_plaintext_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(queries.secret_spans(spark, sample_dir)) == to_multiset(
        itertools.starmap(build_expected_row, rows)
    )
