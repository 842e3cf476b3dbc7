"""From raw documents to a mixed and sharded training corpus.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables folder> <output folder>

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the last
preserve their input columns, regardless of name, and all support empty DataFrames and texts of any length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.decontamination import remove_contaminated
from riskweave.llm.language import filter_by_language, train_language_filter
from riskweave.llm.mixing import mix_sources
from riskweave.llm.near_duplicates import remove_near_duplicates
from riskweave.llm.queries import MIX_SETTINGS, read_table, source_weights
from riskweave.llm.substrings import remove_repeated_words
from riskweave.scratch import scratch_scope, stores_result
from riskweave.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose text is identified as one of the languages in the ``lang`` column.

    Rows with null text or no letters are dropped. A row's own ``lang`` may be null, and duplicate rows are preserved.
    """
    return filter_by_language(docs, train_language_filter(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using 5-word shingles and a similarity threshold of 0.8.

    Rows are deduplicated by id. Rows with a null id or no words are all retained.
    """
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 20 or more words, keeping the first occurrence, and update ``n_chars``.

    Documents with all their words removed are dropped, and rows are deduplicated by id. Rows with a null id or no
    words pass through unchanged.
    """
    cleaned = remove_repeated_words(docs).filter("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        text_length = F.length("row.text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, text_length).otherwise(
            F.col("row.n_chars")
        )
        cleaned = cleaned.withColumn("row", F.col("row").withField("n_chars", n_chars))
    return cleaned.select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Only the text is checked, so rows with null text and uncontaminated rows with null or duplicate ids are retained.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight and return the text segments packed into each shard's shuffled blocks.

    Null is treated as a separate source. Rows are deduplicated by id, and rows with a null id or no words are dropped.
    """
    return mix_sources(docs, source_weights, MIX_SETTINGS).texts()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_into_shards),
]


@stores_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = stores_result(stage)(spark, docs, sf_dir)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write the mixed corpus to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixed corpus")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
