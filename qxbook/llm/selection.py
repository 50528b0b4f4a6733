"""Join filter results back to the full source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qxbook.scaleout.joins import salted_join


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a join key that tolerates null or duplicate IDs."""
    return F.array(F.xxhash64("doc_id"), F.xxhash64("text")).alias("row_key")


def filter_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``docs`` with ``keys_df`` on ``row_key`` and deduplicate by that key."""
    keyed_df = docs.select(row_key(), F.struct("*").alias("doc"))
    matched_df = salted_join(
        keyed_df, keys_df.select("row_key"), ["row_key"], "to_json(doc)", "left_semi"
    )
    return matched_df.dropDuplicates(["row_key"]).select("doc.*")
