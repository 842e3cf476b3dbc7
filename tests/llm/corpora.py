"""Small synthetic corpora for tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "start",
    "spans",
    "size",
    "score",
    "group",
    "kept",
    "n_words",
    "text_hash",
    "count",
    "a.b",
)


def random_text(seed, n_words, vocab_size=5_000):
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts, n_partitions=3):
    """Create a documents DataFrame from an id-to-text dict or a list of texts."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        n_partitions
    )


def edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row, and an id with two texts."""
    shared_text = random_text("shared", 120)
    return [
        (1, shared_text, "en", "a", 0),
        (
            2,
            f"{random_text(2, 200)}\n{shared_text}\n{random_text(3, 9)}",
            "en",
            None,
            None,
        ),
        (3, None, None, "a", None),
        (4, "", "en", "b", 0),
        (5, " \t\n", "en", "b", 3),
        (6, random_text(6, 40_000, 10**6), None, "b", 1),
        (7, random_text(7, 100), "en", "a", 1),
        (7, random_text(7, 100), "en", "a", 1),
        (8, "aaa", "en", "a", 3),
        (8, "zzz yyy", "en", "a", 7),
        (None, shared_text, "en", "a", 1),
        (None, None, None, None, None),
    ]


def edge_case_documents(spark):
    """Create a DataFrame from ``edge_case_rows``, with extra columns that collide with internal column names."""
    extra_fields = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMNS) for row in edge_case_rows()],
        f"{DOCUMENT_SCHEMA}, {extra_fields}",
    )


def empty_documents(spark):
    """Create an empty DataFrame with the document schema."""
    return spark.createDataFrame([], DOCUMENT_SCHEMA)
