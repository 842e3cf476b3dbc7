"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its distinctive n-grams. The filters share their hash functions and are stored
together, one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of all languages that contain
it. A text's masks are popcounted per language, each count is corrected for that filter's false positive rate, and
the highest-scoring language is predicted.

Text is normalized first: letters are lower-cased, and each run of other characters collapses to a single space.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.errors import TrainingDataError
from riskweave.llm.arrays import ngram_hashes, lengths_to_offsets, concat_ranges
from riskweave.llm.documents import require_positive
from riskweave.llm.texts import as_bytes, split_batches
from riskweave.scratch import materialize, scratch_scope

UNDETERMINED = "und"
GRAM_WIDTHS = (1, 3, 4)
DOCS_PER_LANGUAGE = 5_000
# Minimum relative frequency of an n-gram within a language. This also bounds the number of n-grams per language.
MIN_RATE = 2e-6
# Drop an n-gram from a language if it is this many times as frequent in another, as happens with quotes and menus.
FOREIGN_RATIO = 4
MIN_SCORE = 0.25

SLOT_BITS = 19
PROBES = 3
# A filter for this many languages takes 64 MiB.
MAX_LANGUAGES = 1_024

_PROBE_SHIFTS = [64 // PROBES * probe for probe in range(PROBES)]
_BATCH_BYTES = 256 << 10
_PORTION_LETTERS = 1 << 20
_SPACE = ord(" ")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


class LanguageFilter:
    """Bloom filters for ``languages``, most common first. Language ``i`` uses bit ``i % 8`` of ``masks[i // 8]``."""

    def __init__(self, languages: Sequence[str], masks: np.ndarray) -> None:
        self.languages = list(languages)
        self.masks = masks
        set_bit_counts = [
            np.count_nonzero(masks[index // 8] & 1 << index % 8)
            for index in range(len(languages))
        ]
        self.false_positive_rates = (
            np.array(set_bit_counts) / masks.shape[1]
        ) ** PROBES

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and the estimated fraction of its n-grams in that language."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        hits = np.zeros((len(texts), 8 * len(self.masks)))
        ngram_totals = np.zeros(len(texts))
        for hashes, counts in _extract_ngram_hashes(texts):
            ngram_totals += counts
            hits += self._popcounts(hashes, counts)
        fp_rates = self.false_positive_rates
        hit_rates = hits[:, : len(fp_rates)] / np.maximum(ngram_totals, 1)[:, None]
        scores = np.clip(
            (hit_rates - fp_rates) / np.maximum(1 - fp_rates, np.finfo(float).eps), 0, 1
        )
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return np.where(ngram_totals > 0, predictions, UNDETERMINED), scores.max(axis=1)

    def _popcounts(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Count the Bloom filter hits for each text and language."""
        slots = _probe_indices(hashes, self.masks.shape[1])
        offsets = np.repeat(256 * np.arange(len(counts)), counts)
        totals = []
        for byte_plane in self.masks:
            masks = np.bitwise_and.reduce(byte_plane[slots])
            totals.append(
                np.bincount(offsets + masks, minlength=256 * len(counts)).reshape(
                    -1, 256
                )
                @ _BITS_OF_BYTE
            )
        return np.hstack(totals)


def train_language_filter(
    labelled_df: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE
) -> LanguageFilter:
    """Train the filter on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    Languages with more than ``docs_per_language`` distinct texts are downsampled by text hash to about that many.
    """
    require_positive(docs_per_language=docs_per_language)
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    text_counts = valid_df.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("texts")
    )
    text_counts = (
        text_counts.orderBy(F.desc("texts"), "lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise TrainingDataError(
            f"lang has over {MAX_LANGUAGES} values, so it cannot be a column of languages"
        )
    languages = [lang for lang, _ in text_counts]
    n_slots = 1 << SLOT_BITS
    masks = np.zeros((math.ceil(len(languages) / 8), n_slots), np.uint8)
    if not languages:
        return LanguageFilter(languages, masks)

    indexed_df = valid_df.select(
        (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("language"),
        "text",
    )
    sample_fraction = F.lit(
        [docs_per_language / n_texts for _, n_texts in text_counts]
    )[F.col("language")]
    sampled_df = indexed_df.filter(
        F.pmod(F.xxhash64("text"), F.lit(1 << 48)) < sample_fraction * (1 << 48)
    )

    slot = F.explode(
        F.array(
            *(
                F.shiftright("gram", shift).bitwiseAND(n_slots - 1)
                for shift in _PROBE_SHIFTS
            )
        )
    )
    with scratch_scope(labelled_df.sparkSession):
        slots_df = _select_distinctive_ngrams(sampled_df.distinct()).select(
            "language", slot.alias("slot")
        )
        bits_df = slots_df.groupBy("language", F.shiftright("slot", 6)).agg(
            F.expr("bit_or(shiftleft(1L, int(slot)))")
        )
        language_indices, word_indices, bits = (
            column.to_numpy() for column in bits_df.toArrow().columns
        )
    bitsets = np.zeros((len(languages), n_slots // 64), "<i8")
    bitsets[language_indices, word_indices] = bits
    for index, bitset in enumerate(bitsets):
        masks[index // 8] |= (
            np.unpackbits(bitset.view(np.uint8), bitorder="little") << index % 8
        )
    return LanguageFilter(languages, masks)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Predict each row's language from its text, returning ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language with more training texts, then to the name that sorts first. Duplicate rows are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.masks)
    )

    def identify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = LanguageFilter(*broadcast_model.value)
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            languages, scores = local_model.identify(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts_df.mapInArrow(
        identify_partition, "doc_id long, lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageFilter,
    wanted: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` (default: any) with a score of at least ``min_score``.

    All columns are preserved. Texts with no letters are dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.masks)
    )
    allowed = [
        lang
        for lang in (model.languages if wanted is None else wanted)
        if lang != UNDETERMINED
    ]

    def is_allowed_language(texts: pa.Array) -> pa.Array:
        local_model = LanguageFilter(*broadcast_model.value)
        batches = [pa.record_batch({"text": texts})]
        results = (
            local_model.identify(batch["text"])
            for batch in split_batches(batches, "text", _BATCH_BYTES)
        )
        return pa.array(
            np.concatenate(
                [
                    np.isin(langs, allowed) & (scores >= min_score)
                    for langs, scores in results
                ]
            )
        )

    return docs.filter(
        F.arrow_udf(is_allowed_language, "boolean")(F.col("text").cast("string"))
    )


def _select_distinctive_ngrams(texts_df: DataFrame) -> DataFrame:
    """Select the frequent n-grams of each ``language``, excluding those much more frequent in another language."""
    partial_counts = texts_df.mapInArrow(
        _count_ngrams, "language long, gram long, uses long"
    )
    counts = materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    )
    # Safe to broadcast: there are at most MAX_LANGUAGES rows.
    totals = F.broadcast(counts.groupBy("language").agg(F.sum("uses").alias("total")))
    rates = (
        counts.join(totals, "language")
        .withColumn("rate", F.expr("uses / total"))
        .filter(F.col("rate") >= MIN_RATE)
    )
    with_top_rate = rates.withColumn(
        "top_rate", F.max("rate").over(Window.partitionBy("gram"))
    )
    return with_top_rate.filter(
        F.col("rate") * FOREIGN_RATIO > F.col("top_rate")
    ).select("language", "gram")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            for sub_batch in split_batches(
                [batch.filter(pc.equal(batch["language"], language))], "text"
            ):
                for hashes, _ in _extract_ngram_hashes(sub_batch["text"]):
                    grams, counts = np.unique(hashes.view(np.int64), return_counts=True)
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(grams)),
                            "gram": grams,
                            "uses": counts,
                        }
                    )


def _extract_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-gram hashes in text order, with the count per text. N-grams with no letters are skipped."""
    chars, offsets = _normalize_letters(texts)
    for n, start in product(GRAM_WIDTHS, range(0, len(chars), _PORTION_LETTERS)):
        stop = start + _PORTION_LETTERS
        text_starts = np.clip(offsets[:-1], start, stop)
        indices = concat_ranges(
            text_starts, np.clip(offsets[1:] - n + 1, text_starts, stop) - text_starts
        )
        if n == 1:
            indices = indices[chars[indices] != _SPACE]
        yield ngram_hashes(chars[start : stop + n - 1], n)[indices - start], np.diff(
            np.searchsorted(indices, offsets)
        )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as lower-case code points, with one space around each run of letters, and the text offsets."""
    padded = [f" {text.decode(errors='replace')} " for text in as_bytes(texts)]
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    char_map = np.bincount(chars).astype(np.uint32)
    for code_point in np.flatnonzero(char_map):
        char_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else _SPACE
        )
    chars = char_map[chars]
    offsets = lengths_to_offsets([len(text) for text in padded])
    is_letter = chars != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return chars[keep_indices], np.searchsorted(keep_indices, offsets)


def _probe_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one row of slot indices per probe, each from different hash bits. ``size`` must be a power of two."""
    return hashes.view(np.int64) >> np.array(_PROBE_SHIFTS)[:, None] & size - 1
