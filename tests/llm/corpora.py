"""Small synthetic text corpora for the tests."""

import random

from pyspark.sql.functions import lit

from pixloom.runtime import create_small_dataframe

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "row doc id part data kept spans fingerprint leader score removed language contamination host _".split()


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "tu", "re", "sa", "né", "vo", "pi", "du"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]})


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame of ids and texts, with extra columns that have conflicting names."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id BIGINT, text STRING").repartition(3)
    )
