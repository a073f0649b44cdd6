"""Skew-aware joins that salt hot keys to keep partitions balanced."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

from tastemill.session import (
    HOT_KEY_ROWS,
    SMALL_INPUT_BYTES,
    core_count,
    shuffle_partitions,
)
from tastemill.sources.scratch import materialize

# Target number of salt buckets per shuffle partition, across all hot keys.
PARTS_PER_PARTITION = 4

# Maps each hot key's hash to its number of salts. All other keys have one salt.
SaltCounts = dict[int, int]


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame``, which is derived from the input file sizes."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the estimated size of ``frame`` is within Spark's auto-broadcast threshold."""
    threshold = frame.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimate_size_bytes(frame) <= int(number) * 1024 ** ["", *"kmgtp"].index(
        unit
    )


def materialize_if_large(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a reused DataFrame as a scratch table, unless it is small enough that recomputing is cheaper."""
    return frame if fits_broadcast(frame) else materialize(frame, label)


def repartition_if_small(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive work. Large inputs keep their partitioning."""
    if estimate_size_bytes(frame) > SMALL_INPUT_BYTES.of(frame.sparkSession):
        return frame
    return frame.repartition(core_count(frame.sparkSession), *keys)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def row_hash(frame: DataFrame) -> Column:
    """Return a deterministic row hash, so that a retried task sends each row to the same reducer.

    Fractional and array columns are excluded because their rounding and element order can depend on shuffle order.
    """
    deterministic_types = (IntegralType, StringType, DateType, TimestampType)
    return F.hash(
        F.lit(0),
        *(
            quoted(field.name)
            for field in frame.schema
            if isinstance(field.dataType, deterministic_types)
        ),
    )


def large_groups(frame: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a materialized table of the ``key`` values that have more than ``limit`` rows."""
    return materialize(
        frame.groupBy(key).count().filter(f"count > {limit}").select(key),
        "large_groups",
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join the lookup ``table`` to ``facts``, whose join keys may be skewed.

    Spark chooses the join strategy. If a shuffle is needed, each hot key is salted in proportion to its
    row count, and the matching rows of ``table`` are replicated for each salt.

    ``skewed_like`` is a DataFrame with the same keys as ``facts`` that is cheaper to scan for hot keys. To skip that
    scan, pass ``counts``: the join keys, with an upper bound on each key's row count as the last column.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    salts = (
        {}
        if fits_broadcast(table)
        else salt_counts(facts if skewed_like is None else skewed_like, keys, counts)
    )
    return salted_join(facts, table, keys, how, salts)


def lookup_expanded(
    facts: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run an inner :func:`lookup` on exploded ``facts``, whose size the optimizer underestimates.

    Unless ``table`` can be broadcast, ``facts`` is materialized first so that the join is planned with its actual size.
    """
    return lookup(
        facts if fits_broadcast(table) else materialize(facts, "expanded"),
        table,
        on,
        "inner",
    )


def lookup_shuffled(
    facts: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`lookup` as a sort-merge join, to avoid broadcasting highly compressed data that looks small."""
    return salted_join(
        facts, table.hint("merge"), keys, "inner", salt_counts(facts, keys)
    )


def split_by_key_match(
    frame: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``frame`` into matched and unmatched rows, by whether their join key appears in ``keys``."""
    return lookup(frame, keys, on, "semi"), lookup(frame, keys, on, "anti")


def salt_counts(
    frame: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> SaltCounts:
    """Compute the number of salts for each hot key, in proportion to its row count.

    Each returned key exceeds one salt bucket, so at most ``PARTS_PER_PARTITION`` keys per shuffle partition are
    collected to the driver.
    """
    if fits_broadcast(frame):
        return {}
    spark = frame.sparkSession
    n_buckets = PARTS_PER_PARTITION * shuffle_partitions(spark)
    hot_key_threshold = HOT_KEY_ROWS.of(spark)
    key_hash = F.xxhash64(*keys)
    key_counts = (
        frame.groupBy(key_hash).count()
        if counts is None
        else counts.select(key_hash, counts.columns[-1])
    )
    hot_keys = key_counts.toDF("key_hash", "count").filter(
        f"count > {hot_key_threshold}"
    )
    rows_per_bucket = hot_keys.selectExpr(
        f"greatest(ceil(sum(count) / {n_buckets}), {hot_key_threshold})"
    ).scalar()
    salts = hot_keys.select(
        "key_hash", F.ceil(F.col("count") / rows_per_bucket).alias("n_salts")
    )
    return dict(salts.filter("n_salts > 1").collect())


def salted_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str, salts: SaltCounts
) -> DataFrame:
    """Join as :func:`lookup` does, using precomputed :func:`salt_counts` that callers can reuse across joins."""
    if not salts:
        return facts.join(table, list(keys), how)
    return (
        _add_salt(facts, keys, salts)
        .join(_replicate_per_salt(table, facts, keys, salts), [*keys, "salt"], how)
        .drop("salt")
    )


@contextmanager
def repeated_lookup(
    facts: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner :func:`lookup` function. ``facts`` is salted, shuffled and sorted only once."""
    salts = salt_counts(facts, keys)
    prepared_facts, join_keys = (
        (_add_salt(facts, keys, salts), [*keys, "salt"])
        if salts
        else (facts, list(keys))
    )
    prepared_facts = (
        prepared_facts.repartition(shuffle_partitions(facts.sparkSession), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        yield lambda table: prepared_facts.join(
            _replicate_per_salt(table, facts, keys, salts) if salts else table,
            join_keys,
        ).drop("salt")
    finally:
        prepared_facts.unpersist()


def _add_salt(facts: DataFrame, keys: Sequence[str], salts: SaltCounts) -> DataFrame:
    # The partition id spreads duplicate rows across salts and is stable across task retries.
    salt_hash = F.hash(F.spark_partition_id(), row_hash(facts))
    return facts.withColumn(
        "salt", F.pmod(salt_hash, _salt_count_expr(F.xxhash64(*keys), salts))
    )


def _replicate_per_salt(
    table: DataFrame, facts: DataFrame, keys: Sequence[str], salts: SaltCounts
) -> DataFrame:
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(dict(facts.dtypes)[key]) for key in keys)
    )
    return table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), _salt_count_expr(key_hash, salts) - 1))
    )


def _salt_count_expr(key_hash: Column, salts: SaltCounts) -> Column:
    """Look up a key's salt count in a hash table embedded in the plan as a literal, with about one hot key per slot."""
    slots = [{"hashes": [], "counts": []} for _ in salts]
    for hot_hash, count in sorted(salts.items()):
        slots[hot_hash % len(slots)]["hashes"].append(hot_hash)
        slots[hot_hash % len(slots)]["counts"].append(count)
    hash_table = F.from_json(
        F.lit(json.dumps(slots)),
        "ARRAY<STRUCT<hashes: ARRAY<BIGINT>, counts: ARRAY<INT>>>",
    )
    slot = F.get(hash_table, F.pmod(key_hash, F.lit(len(slots))).cast("int"))
    index = F.array_position(slot["hashes"], key_hash).cast("int") - 1
    return F.coalesce(F.get(slot["counts"], index), F.lit(1))
