"""Document quality classifier with site-level priors estimated by hierarchical empirical Bayes.

A logistic regression on text features predicts the probability that each document is high quality. The probabilities
are aggregated by path, by host and globally. Host rates are shrunk towards the global rate, and path rates towards
their host rate, using Beta priors whose strengths are estimated from the between-group variance. Each document's
leave-one-out path posterior then replaces the global rate in the classifier's odds.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.columns import MARGIN
from riskweave.config import FitSettings, Roles
from riskweave.llm.arrays import extend_hashes
from riskweave.llm.texts import LOWER_CASE, TokenizedWords, as_bytes, split_batches
from riskweave.models.fitting import fit_logistic
from riskweave.operators.joins import adaptive_broadcast_join
from riskweave.scratch import materialize, stores_result

FEATURES = (
    "brevity",
    "log_word_length",
    "short_word_share",
    "repeated_pair_share",
    "repeated_line_share",
    "unfinished_line_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
)
CLASSIFIER_SETTINGS = FitSettings(c=100.0, tol=1e-7)
# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTHS = (2.0, 1e6)

_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_MIN_RATE = 1e-6


def url_host(url: Column) -> Column:
    """Extract the lowercase URL host without a leading ``www.`` or ``m.``, or null if the URL is malformed."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def url_section(url: Column) -> Column:
    """Extract the first directory of the URL path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), r"^/([^/]*)/", 1)


@stores_result
def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Train on documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``, then score every row.

    Returns ``doc_id``, the final ``score``, a ``keep`` flag (``score >= threshold``) and the score components:
    ``text_score``, ``host_posterior`` and ``path_posterior``. ``host`` and ``path`` are expressions over ``docs``,
    with null treated as a regular grouping key. Text with no words scores 0. Duplicate rows are all counted and
    returned. Ids with conflicting labels are treated as unlabelled. Unless both classes have labels, the text score
    falls back to the smoothed positive label rate, which is 0.5 if there are no labels.
    """
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        _group_key(host).alias("host"),
        _group_key(host, path).alias("path"),
        F.col("text").cast("string"),
    )
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = materialize(
        keyed_docs.mapInArrow(
            _extract_text_features,
            f"doc_id long, host string, path string, {feature_schema}",
        )
    )
    scored = _with_text_score(features_df, labels).select(
        "doc_id", "host", "path", "text_score"
    )

    text_score = F.col("text_score")
    agg_exprs = (
        F.count("*").alias("n"),
        F.sum(text_score).alias("good"),
        F.sum(text_score * text_score).alias("squares"),
    )
    path_stats = materialize(scored.groupBy("host", "path").agg(*agg_exprs))
    host_stats = materialize(_sum_group_stats(path_stats, "host"))
    global_stats = _sum_group_stats(host_stats).first()
    global_rate = ((global_stats.good or 0) + 0.5) / ((global_stats.n or 0) + 1)
    host_strength = estimate_prior_strength(
        host_stats.withColumn("parent", F.lit("corpus"))
    )
    path_strength = estimate_prior_strength(
        path_stats.withColumn("parent", F.col("host"))
    )

    # Each level excludes the contribution of the level below to avoid double-counting documents.
    site_stats = adaptive_broadcast_join(
        path_stats,
        host_stats.selectExpr("host", "n AS host_n", "good AS host_good"),
        "host",
    )
    enriched = adaptive_broadcast_join(
        scored.drop("host"), site_stats.drop("host", "squares"), "path"
    )
    n, good, host_n, host_good = map(F.col, ("n", "good", "host_n", "host_good"))
    path_prior = _smoothed_rate(
        host_good - good, host_n - n, F.lit(global_rate), host_strength
    )
    path_posterior = _smoothed_rate(good - text_score, n - 1, path_prior, path_strength)
    odds_ratio = _odds(path_posterior) / _odds(F.lit(global_rate))
    score = text_score * odds_ratio / (text_score * odds_ratio + (1 - text_score))
    return enriched.select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("keep"),
        "text_score",
        _smoothed_rate(host_good, host_n, F.lit(global_rate), host_strength).alias(
            "host_posterior"
        ),
        path_posterior.alias("path_posterior"),
    )


def estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the strength of the parent-rate prior, as a pseudo-count of documents, by the method of moments.

    ``group_stats`` holds each group's ``parent``, size (``n``), sum of scores (``good``) and sum of squared scores
    (``squares``). ANOVA estimates the variance of the true group rates within each parent. The smaller it is relative
    to the within-group variance, the stronger the prior.
    """
    fitted_squares = F.col("good") * F.col("good") / F.col("n")
    parent_stats = group_stats.groupBy("parent").agg(
        (F.sum("squares") - F.sum(fitted_squares)).alias("within"),
        (F.sum("n") - F.count("*")).alias("within_freedom"),
        (F.sum(fitted_squares) - F.sum("good") ** 2 / F.sum("n")).alias("between"),
        (F.count("*") - 1).alias("between_freedom"),
        (F.sum("n") - F.sum(F.col("n") ** 2) / F.sum("n")).alias("weight"),
    )
    totals = parent_stats.agg(
        *(F.sum(name).alias(name) for name in parent_stats.columns[1:])
    ).first()
    min_strength, max_strength = PRIOR_STRENGTHS
    if not totals.within_freedom or not totals.between_freedom:
        return max_strength
    within_var = totals.within / totals.within_freedom
    between_var = (totals.between - totals.between_freedom * within_var) / totals.weight
    return (
        min(max(within_var / between_var, min_strength), max_strength)
        if between_var > _MIN_RATE**2
        else max_strength
    )


def _group_key(*levels: Column) -> Column:
    """Hash the columns into a compact, non-null grouping key that distinguishes null from any string."""
    return F.md5(F.to_json(F.array(*(level.cast("string") for level in levels))))


def _sum_group_stats(group_stats: DataFrame, *keys: str) -> DataFrame:
    return group_stats.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n", "good", "squares"))
    )


def _smoothed_rate(
    score_sum: Column, n: Column, prior: Column, strength: float
) -> Column:
    return (score_sum + strength * prior) / (n + strength)


def _odds(rate: Column) -> Column:
    return F.greatest(rate, F.lit(_MIN_RATE)) / F.greatest(1 - rate, F.lit(_MIN_RATE))


def _with_text_score(features_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``text_score``, the probability of high quality predicted from text features alone."""
    quality = F.col("quality").cast("long")
    mean_labels = (
        labels.where(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("quality"))
    )
    consistent_labels = mean_labels.where(F.col("quality").isin(0, 1)).select(
        "doc_id", quality
    )
    has_words = F.col(FEATURES[0]).isNotNull()
    train_df = materialize(
        features_df.where(has_words)
        .join(consistent_labels, "doc_id")
        .select(*FEATURES, "quality")
    )
    n, n_positive = train_df.agg(F.count("*"), F.count_if(quality == 1)).first()
    if 0 < n_positive < n:
        model = fit_logistic(
            train_df, Roles((), FEATURES, "quality"), CLASSIFIER_SETTINGS
        ).model
        features_df = model.with_margin(features_df)
        probability = 1 / (1 + F.exp(-F.col(MARGIN)))
    else:
        probability = F.lit((n_positive + 0.5) / (n + 1))
    return features_df.withColumn(
        "text_score", F.when(has_words, probability).otherwise(0.0)
    )


def _extract_text_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its feature columns, which are null for text with no words."""
    class_masks = np.array(
        [np.isin(np.arange(256), list(byte_class)) for byte_class in _BYTE_CLASSES],
        np.float64,
    )
    for batch in split_batches(batches, "text"):
        texts = as_bytes(batch["text"])
        words = TokenizedWords(texts, LOWER_CASE)
        word_hashes = words.symbols()
        lengths = words.ends - words.starts
        features = np.full((len(FEATURES), len(texts)), np.nan)
        for row in np.flatnonzero(words.counts):
            text = texts[row]
            word_slice = slice(words.offsets[row], words.offsets[row + 1])
            byte_ratios = (
                class_masks
                @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                / len(text)
            )
            features[:, row] = (
                *_word_features(word_hashes[word_slice], lengths[word_slice]),
                *_line_features(text),
                *byte_ratios,
            )
        keys = batch.drop_columns("text")
        columns = [
            *keys.columns,
            *(pa.array(values, from_pandas=True) for values in features),
        ]
        yield pa.record_batch(columns, names=[*keys.schema.names, *FEATURES])


def _word_features(
    word_hashes: np.ndarray, lengths: np.ndarray
) -> tuple[float, float, float, float]:
    bigrams = np.sort(extend_hashes(word_hashes[:-1], word_hashes[1:]))
    n_repeated = np.count_nonzero(bigrams[1:] == bigrams[:-1])
    n_short = np.count_nonzero(lengths <= 3)
    return (
        len(word_hashes) ** -0.5,
        np.log(lengths.mean()),
        n_short / len(word_hashes),
        n_repeated / len(word_hashes),
    )


def _line_features(text: bytes) -> tuple[float, float]:
    line_counts = Counter(filter(None, map(bytes.strip, text.splitlines())))
    repeated_bytes = sum(len(line) * (count - 1) for line, count in line_counts.items())
    n_unterminated = sum(
        count
        for line, count in line_counts.items()
        if not line.endswith(_SENTENCE_ENDS)
    )
    return repeated_bytes / len(text), n_unterminated / line_counts.total()
