"""Queries that run each operator on its full table with production settings and return flat summary columns.

Every query takes a SparkSession and the directory containing the tables.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.folders import get_file_size, is_file, literal
from riskweave.llm.decontamination import find_benchmark_matches
from riskweave.llm.language import identify_languages, train_language_filter
from riskweave.llm.license_rules import PRIORITIES
from riskweave.llm.licenses import distinct_labels, scan_licenses
from riskweave.llm.mixing import MixSettings, mix_sources
from riskweave.llm.near_duplicates import SimilaritySettings, cluster_near_duplicates
from riskweave.llm.neighbours import find_nearest_neighbours
from riskweave.llm.quality import score_quality
from riskweave.llm.repeated_bytes import remove_repeated_bytes
from riskweave.llm.substrings import remove_repeated_words

MIDDLING_FILE_BYTES = range(4 << 20, 128 << 20)
QUERY_EVERY = 50
LANGUAGE_FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table. A single medium-sized file often has one row group, so repartition it across all cores."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(literal(path))
    if is_file(spark, path) and get_file_size(spark, path) in MIDDLING_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df[0])
    return df


def source_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
    """Assign the default weights to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, with a count and digest of the matched items."""
    matched = find_benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids = F.array_sort(
        F.array_distinct(F.col("matches.item_id").cast("array<string>"))
    )
    return matched.select(
        "doc_id",
        "n_words",
        _covered_word_count(F.col("matches")).alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report the positions and labels of each document's licence phrase matches, plus the labels from all rules."""
    phrase_matches = F.filter(
        "detections", lambda detection: detection.priority == PRIORITIES["phrase"]
    )
    scanned = scan_licenses(read_table(spark, folder, "documents")).withColumn(
        "base", phrase_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(distinct_labels(F.col("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("licenses", "base.label")), ",").alias(
            "labels"
        ),
        "score",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality. The table has no URLs, so ``source`` is used as the host and ``lang`` as the path."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    return score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50, excluding the vector itself."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, k=5
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), SimilaritySettings(shingle_words=2)
    )


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word sequences, reporting words removed and a digest of each whitespace-normalised result."""
    cleaned = remove_repeated_words(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("row.text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "row.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words the default source mix samples from each document."""
    return mix_sources(
        read_table(spark, folder, "documents"), source_weights, MIX_SETTINGS
    ).usage()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents and holding out the rest for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    predictions = identify_languages(
        docs, train_language_filter(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings, reporting bytes removed and a digest of each document's remaining bytes."""
    cleaned = remove_repeated_bytes(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _covered_word_count(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start position."""

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc.reach, match.start + match.n_words)
        word_count = acc.words + max_end - F.greatest(acc.reach, match.start)
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    return F.aggregate(
        matches, F.expr("struct(0L AS words, 0L AS reach)"), merge_match
    ).words
