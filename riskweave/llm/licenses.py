"""Licence detection using prioritized signature rules.

Each text is first normalized to words separated by single spaces, where a word is a run of ASCII letters, digits and
non-ASCII characters, with A-Z lower-cased. A single Aho-Corasick pass prefilters the rules by keyword, so only rules
with a keyword hit run their regex. A detection is suppressed if it is contained in another of equal or higher priority,
or overlaps one of higher priority, so "Lesser General Public License, version 2.1" is reported once, as that licence.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskweave.errors import ConfigError
from riskweave.llm.license_rules import RULES, TOP_PRIORITY, Rule
from riskweave.llm.texts import ALPHANUMERIC, as_bytes, split_batches

_DETECTION = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "priority": pa.int32(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "detections": pa.list_(_DETECTION)}
)


class Detection(NamedTuple):
    """A rule match spanning word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    label: str
    priority: int
    suppressed: bool = False


class LicenseScanner:
    """A rule matcher with a keyword prefilter. Each pattern is compiled lazily on its first keyword hit."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules, self._patterns = rules, {}
        indices_by_keyword = defaultdict(list)
        for index, rule in enumerate(rules):
            for keyword in rule.keywords:
                indices_by_keyword[f" {keyword}"].append(index)
        self._keywords = ahocorasick.Automaton()
        for keyword, indices in indices_by_keyword.items():
            self._keywords.add_word(keyword, tuple(indices))
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the text's word count and its detections, sorted by position."""
        words = text.translate(ALPHANUMERIC).split()
        normalized = f" {b' '.join(words).decode(errors='replace')} "
        keyword_hits = {indices for _, indices in self._keywords.iter(normalized)}
        matches = [
            match
            for index in sorted(set().union(*keyword_hits))
            for match in self._matches(index, normalized)
        ]
        return len(words), resolve_overlaps(matches)

    def _matches(self, rule_index: int, normalized: str) -> Iterator[Detection]:
        rule = self._rules[rule_index]
        if rule_index not in self._patterns:
            self._patterns[rule_index] = re.compile(f" (?:{rule.pattern})(?= )")
        word_offset = char_offset = 0
        for match in self._patterns[rule_index].finditer(normalized):
            word_offset = word_offset + normalized.count(
                " ", char_offset, match.start()
            )
            char_offset = match.start()
            yield Detection(
                word_offset,
                word_offset + match[0].count(" "),
                rule.label_for(match),
                rule.priority,
            )


def resolve_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Sort detections and flag the suppressed ones. Ties on span and priority go to the first in input order."""
    sorted_detections = sorted(
        detections,
        key=lambda detection: (detection.start, -detection.end, -detection.priority),
    )
    suppressed, active = set(), []
    for index, detection in enumerate(sorted_detections):
        active = [
            other_index
            for other_index in active
            if sorted_detections[other_index].end > detection.start
        ]
        for other_index in active:
            other = sorted_detections[other_index]
            if other.priority < detection.priority:
                suppressed.add(other_index)
            elif other.priority > detection.priority or other.end >= detection.end:
                suppressed.add(index)
        active.append(index)
    return [
        detection._replace(suppressed=index in suppressed)
        for index, detection in enumerate(sorted_detections)
    ]


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, unsuppressed ``licenses`` and a ``score`` from 0 to 1 per row.

    Detections have ``start`` and ``end`` word offsets, a ``label``, a ``priority`` and a ``suppressed`` flag. The
    score is the highest detected priority divided by ``TOP_PRIORITY``. A null or empty text has no words or detections
    and scores 0. Rows are scanned independently of their ids, so duplicate rows are preserved.
    """
    if not rules or not all(
        rule.keywords and 0 < rule.priority <= TOP_PRIORITY for rule in rules
    ):
        raise ConfigError(
            f"give at least one rule, each with a keyword and a priority from 1 to {TOP_PRIORITY}"
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(rules)
        for batch in split_batches(batches, "text"):
            word_counts, detections = zip(
                *map(scanner.scan, as_bytes(batch["text"])), strict=True
            )
            yield pa.record_batch(
                [batch["doc_id"], word_counts, detections], schema=_SCAN_SCHEMA
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    score = F.coalesce(F.array_max("detections.priority"), F.lit(0)) / TOP_PRIORITY
    scanned_df = texts_df.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))
    return scanned_df.withColumns(
        {"licenses": distinct_labels(unsuppressed), "score": score}
    )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels from an array of detections."""
    return F.array_sort(F.array_distinct(detections["label"]))
