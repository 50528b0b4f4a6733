"""Skew-aware joins for a left side in which one key may account for a large share of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qxbook.scaleout.parallel import get_shuffle_partitions

_SALT = "_salt"
_SALTS = "_salts"
_KEY = "_hot_key"

# Key frequencies are estimated from a sample. A key below the minimum sample count is never hot.
_SAMPLE_FRACTION = 1 / 16
_MIN_SAMPLE_COUNT = 8

# Salts are hash-partitioned, so use several per partition to even out collisions.
_SALTS_PER_PARTITION = 4

_WORD, _MARKS = "_word", "_marks"

# Cap the Bloom filter at this many 64-bit words, regardless of the number of keys.
_MAX_FILTER_WORDS = 1 << 19
_BLOOM_KEYS_PER_WORD = 2


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], counted: str | None = None
) -> dict[int, int]:
    """Map the hash of each hot join key to a salt count proportional to its row count.

    A key is hot if it has more rows than an average shuffle partition, so there are fewer hot keys
    than partitions. The estimate affects only the query plan, never the result. If ``rows`` is
    already aggregated, ``counted`` names the column that holds the original row counts.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(*on).alias(_KEY)
    if counted:
        scaled_counts = rows.select(
            key_hash, (F.col(counted) * _SAMPLE_FRACTION).alias("count")
        )
        counts = scaled_counts.union(scaled_counts.select(F.lit(None), F.sum("count")))
    else:
        counts = (
            rows.select(key_hash).sample(_SAMPLE_FRACTION, seed=0).rollup(_KEY).count()
        )
    frequent_keys = counts.where(F.col("count") >= _MIN_SAMPLE_COUNT).orderBy(
        F.desc("count"), _KEY
    )
    top_counts = dict(frequent_keys.limit(num_partitions + 1).collect())
    total = top_counts.pop(None, 0)
    return {
        key_hash: int(_SALTS_PER_PARTITION * num_partitions * count / total)
        for key_hash, count in top_counts.items()
        if count * num_partitions > total
    }


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join ``lookup_df``, which has few rows per key, salting hot keys to avoid skew.

    ``how`` is inner, left, left_semi or left_anti. The rows of a hot key are salted by ``salt_by``,
    a SQL expression that varies within a key, and its lookup rows are replicated once per salt; all
    other keys join as usual. The salt is a hash rather than a random number because a retried task
    must partition its rows exactly as the failed attempt did.

    ``hot`` is the result of ``find_hot_keys``, which runs eagerly if it is omitted. When ``rows``
    is expensive to compute, derive ``hot`` from a cheaper table with the same keys.
    """
    hot = find_hot_keys(rows, on) if hot is None else hot
    if not hot:
        return rows.join(lookup_df, list(on), how)
    values_sql = ", ".join(
        f"({key_hash}L, {num_salts}L)" for key_hash, num_salts in hot.items()
    )
    salt_counts = F.broadcast(
        rows.sparkSession.sql(f"VALUES {values_sql}").toDF(_KEY, _SALTS)
    )
    key_hash = F.xxhash64(
        *[F.col(name).cast(rows.schema[name].dataType) for name in on]
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.join(salt_counts, key_hash == F.col(_KEY), "left")
        return with_salt_counts.withColumn(_SALT, F.expr(salt_expr)).drop(_KEY, _SALTS)

    salted_df = add_salt(rows, f"pmod(xxhash64({salt_by}), coalesce({_SALTS}, 1))")
    replicated_df = add_salt(
        lookup_df, f"explode(sequence(0, coalesce({_SALTS}, 1) - 1))"
    )
    return salted_df.join(replicated_df, [*on, _SALT], how).drop(_SALT)


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key, using ``salted_join``."""
    return salted_join(rows, lookup_df, on, salt_by, "left", hot)


def bloom_filtered_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Run ``salted_lookup`` behind a Bloom filter, so most unmatched rows skip the shuffle.

    Intended for wide rows with a low match rate. The filter's size is bounded; as it fills up, more
    false positives are joined, but the result is the same. Both sides are read more than once, and
    their join keys must have the same types.
    """
    num_words = min(lookup_df.count() // _BLOOM_KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 18), {num_words})")
    bit_positions = [
        f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (0, 6, 12)
    ]
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = lookup_df.groupBy(word_index.alias(_WORD)).agg(
        F.bit_or(bitmask).alias(_MARKS)
    )
    probed_df = rows.join(F.broadcast(bloom_filter), word_index == F.col(_WORD), "left")
    may_match = F.col(_MARKS).bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidate_df, unmatched_df = (
        probed_df.where(condition).select(*rows.columns)
        for condition in (may_match, ~may_match)
    )
    return salted_lookup(candidate_df, lookup_df, on, salt_by, hot).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def flag_matches(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    flag_col: str,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Add ``flag_col``, true if the row's key is in ``lookup_df``, which has one row per key."""
    flagged_keys = lookup_df.selectExpr(*on, f"true AS {flag_col}")
    return salted_lookup(rows, flagged_keys, on, salt_by, hot).withColumn(
        flag_col, F.isnotnull(flag_col)
    )
