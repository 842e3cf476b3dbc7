"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations, groupby


def alphanumeric_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def windows(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def benchmark_hits(text, items, window):
    """Return an (item id, word index) pair for each word covered by an n-gram shared with a benchmark item."""
    words, hits = alphanumeric_words(text), set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        width = min(window, len(item_words))
        item_ngrams = set(windows(item_words, width))
        for start, ngram in enumerate(windows(words, width)):
            hits.update(
                (item_id, start + offset)
                for offset in range(width)
                if ngram in item_ngrams
            )
    return hits


def near_duplicate_classes(texts, width, min_jaccard_percent=80):
    """Map each document id to its shingle count and the smallest id in its near-duplicate cluster."""
    words_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: set(windows(words, min(width, len(words)))) if words else set()
        for doc_id, words in words_by_id.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= min_jaccard_percent * len(shingles[a] | shingles[b])
    ]
    component_ids = components(edges)
    return {
        doc_id: (len(doc_shingles), component_ids.get(doc_id, doc_id))
        for doc_id, doc_shingles in shingles.items()
    }


def components(edges):
    component_ids = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def deduplicate_words(texts, window):
    """Map each document id to the words left after removing all but the first occurrence of each n-gram."""
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_indices = (texts[doc_id] or "").encode().split(), set()
        for start, ngram in enumerate(windows(words, window)):
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        retained_words[doc_id] = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
    return retained_words


def deduplicate_bytes(texts, length):
    """Remove every copy of each repeated ``length``-byte substring; return (retained bytes, removed span count) by id."""
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        content[i : i + length]
        for content in contents.values()
        for i in range(len(content) - length + 1)
    )
    results = {}
    for doc_id, content in contents.items():
        removal_mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(content, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id] = (
            retained_bytes,
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
        )
    return results
