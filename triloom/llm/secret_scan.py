"""Credential detection and redaction, including in arbitrarily nested URL, Unicode, base64 and compressed encodings.

Documents are scanned within their partition, without a shuffle. One vectorized search per batch filters out
texts with no secrets or encoded content; the rest are decoded and scanned through a queue of layers.
"""

import hashlib
import re
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.llm.encoded_layers import ENCODED_PATTERN, Layer, as_bytes, unwrap

UNSCANNED = "unscanned"
MOST_DECODED_BYTES = 32 * 2**20

_GROWTH_PER_CHARACTER = 32
# Streams nested in another stream all map to the same span, so they are distinguished by content prefix.
_OPENING_CHARS = 256
_FINDINGS = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)
_FINDING = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encodings": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Rule:
    """A detection rule: reports leftmost non-overlapping matches whose ``group`` is at least ``least_chars`` long.

    The pattern must behave the same in Python's ``re`` (ASCII mode) and RE2. A partially escaped secret is only
    detected if it lies on one line and within `CONTEXT_WORDS` words; matches of `RULES` span at most three.
    """

    kind: str
    pattern: str
    group: int = 0
    least_chars: int = 1


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


class Finding(NamedTuple):
    """A secret's span in code points (end exclusive) and its enclosing encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, most_bytes: int = MOST_DECODED_BYTES
) -> DataFrame:
    """Return ``doc_id`` and ``findings``, an array of `Finding` sorted by start and then rule, for each row.

    Null or empty text has no findings. Rows are scanned independently, so null ids and duplicate rows are
    preserved; other columns are ignored. Nesting depth is unlimited. Decoding stops early only if a document
    expands to more than 32 times its size plus ``most_bytes``, as a decompression bomb does. The remainder is
    then reported with the kind `UNSCANNED`, so the scan fails closed and treats it as a secret.
    A truncated compressed stream is reported the same way, unless it is only a few bytes long.
    """
    return docs.select(
        "doc_id",
        _build_findings_column(F.col("text"), rules, most_bytes).alias("findings"),
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each run of overlapping findings in ``text`` with ``mask``, preserving all other columns."""

    def redact(texts: pa.Array) -> pa.Array:
        findings_by_row = dict(_scan_batch(texts, rules, MOST_DECODED_BYTES))
        masked = [
            _mask_findings(texts[row].as_py(), findings, mask)
            for row, findings in findings_by_row.items()
        ]
        has_findings = pa.array(
            [row in findings_by_row for row in range(len(texts))], pa.bool_()
        )
        return pc.replace_with_mask(texts, has_findings, pa.array(masked, texts.type))

    return docs.withColumn("text", F.arrow_udf(redact, "string")("text"))


def scan_text(
    text: str, rules: Sequence[Rule] = RULES, most_bytes: int = MOST_DECODED_BYTES
) -> list[Finding]:
    """Scan a text and its decoded layers breadth-first, until no decoder yields a new layer.

    Layers are deduplicated by source span and content. This breaks cycles, such as an archive that contains
    itself, and merges paths that decode the same encodings in a different order.
    A truncated stream is reported only if no other path decodes it completely.
    """
    findings: dict[tuple, Finding] = {}
    partial_findings: dict[tuple, Finding] = {}
    truncated_streams = []
    complete_streams = defaultdict(list)
    byte_budget = most_bytes + _GROWTH_PER_CHARACTER * len(text)
    queue, seen = deque([Layer(text)]), set()
    while queue:
        layer = queue.popleft()
        for rule_idx, rule in enumerate(rules):
            for match in re.finditer(rule.pattern, layer.text, re.ASCII):
                if len(match[rule.group]) >= rule.least_chars:
                    start, end = layer.locate(*match.span())
                    target = partial_findings if layer.in_excerpt() else findings
                    target.setdefault(
                        (start, rule_idx, end),
                        Finding(rule.kind, start, end, layer.encodings()),
                    )
        for child in unwrap(layer, byte_budget + 1):
            if child.unfinished:
                truncated_streams.append(
                    (
                        *child.locate(0, 1),
                        child.encodings(),
                        child.text[:_OPENING_CHARS],
                    )
                )
            if not child.text:
                continue
            content = as_bytes(child.text)
            start, end = child.locate(0, len(child.text))
            if not child.unfinished:
                complete_streams[start, child.encoding].append(
                    (end, child.encodings(), child.text[:_OPENING_CHARS])
                )
            dedup_key = start, end, hashlib.blake2b(content, digest_size=16).digest()
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(content) > byte_budget:
                findings.setdefault(
                    (start, len(rules), end),
                    Finding(UNSCANNED, start, end, child.encodings()),
                )
            else:
                byte_budget -= len(content)
                queue.append(child)
    for start, end, encodings, prefix in truncated_streams:
        if not any(
            complete_end >= end
            and complete_prefix.startswith(prefix)
            and path.count(path[-1]) == encodings.count(path[-1])
            for complete_end, path, complete_prefix in complete_streams[
                start, encodings[-1]
            ]
        ):
            partial_findings.setdefault(
                (start, len(rules), end), Finding(UNSCANNED, start, end, encodings)
            )
    return _drop_contained_findings(findings, partial_findings)


def _drop_contained_findings(
    findings: dict[tuple, Finding], partial_findings: dict[tuple, Finding]
) -> list[Finding]:
    """Merge and sort the findings, dropping partial findings contained in another finding of the same kind."""
    merged = partial_findings | findings
    max_end = defaultdict(int)
    for start, rule_idx, end in sorted(merged, key=lambda key: (key[0], -key[2])):
        if end <= max_end[rule_idx] and (start, rule_idx, end) not in findings:
            del merged[start, rule_idx, end]
        max_end[rule_idx] = max(max_end[rule_idx], end)
    return [merged[key] for key in sorted(merged)]


def _build_findings_column(
    text: Column, rules: Sequence[Rule], most_bytes: int
) -> Column:
    def scan(texts: pa.Array) -> pa.Array:
        findings_by_row = dict(_scan_batch(texts, rules, most_bytes))
        return pa.array(
            [findings_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_FINDING),
        )

    return F.arrow_udf(scan, _FINDINGS)(text)


def _scan_batch(
    texts: pa.Array, rules: Sequence[Rule], most_bytes: int
) -> Iterator[tuple[int, list[Finding]]]:
    is_candidate = pc.match_substring_regex(
        texts, "|".join([*(rule.pattern for rule in rules), ENCODED_PATTERN])
    )
    for row in pc.indices_nonzero(is_candidate).to_pylist():
        if findings := scan_text(texts[row].as_py(), rules, most_bytes):
            yield row, findings


def _mask_findings(text: str, findings: Sequence[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], mask]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]
