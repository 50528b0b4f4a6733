"""Helpers for building small test corpora. All texts are synthetic, mostly random syllables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
)

SYLLABLES = {
    "north": "ska vik holm fjor strand berg sund ny øy ås".split(),
    "south": "la mi ño que cio ra do es pa lu".split(),
    "east": "да ко ни ра ст во ли пре же ту".split(),
}

# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = "digest node size count words block language part tile host doc row_key _salt".split()


def generate_text(seed, num_words=120, lang="north"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text[, lang]) rows, plus columns that must not affect results."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_sample_rows(samples_dir, table_name, scale="sf0.001"):
    return pq.read_table(samples_dir / scale / f"{table_name}.parquet").to_pylist()
