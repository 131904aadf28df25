"""Joins that stay balanced under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from orderlake.session import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 256


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has few rows per key, using null-safe equality.

    No broadcast is forced. When the table is too large to broadcast, the null-safe keys give each side its own
    shuffle, which adaptive query execution (AQE) needs in order to split a skewed partition. A plain equi-join
    would reuse the shuffle that deduplicated the table, leaving a hot key in one task.
    Keys in ``never_null`` use plain equality, so filters on them can be pushed down to the table as well.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key) == F.col(alias) if key in never_null else F.equal_null(key, alias)
        for key, alias in aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join_by_batch(rows: DataFrame, snapshots: DataFrame, key: str) -> DataFrame:
    """Apply ``lookup_join`` on batch date and ``key``. Date filters on ``rows`` also prune ``snapshots``."""
    return lookup_join(rows, snapshots, ["batch_date", key], never_null=["batch_date"])


def broadcast_if_small(
    table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize a table and add a broadcast hint if its measured size is within ``limit_bytes``.

    Use this for an aggregate that is joined back to its source rows. Spark estimates the aggregate's size from
    its input, and would shuffle all those rows before discovering that a broadcast was possible.
    """
    table = materialize(table)
    variable_width_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType | DateType)
    ]
    row_bytes = 8 * len(table.columns) + F.octet_length(
        F.struct(*variable_width_cols).cast("string")
    )
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if total_bytes <= limit_bytes else table


def salt_count(row_count: Column) -> Column:
    """Return the number of salts ``salted_join`` should use for a key with ``row_count`` rows."""
    return F.ceil(row_count / ROWS_PER_SALT).cast("int")


def salted_join(
    salted_df: DataFrame, replicated_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute their output across tasks.

    AQE detects skew by input size, so it misses keys that are only large in the output. Both sides must have a
    ``salts`` column with the key's salt count; a small key has one salt and is joined as usual.
    """
    num_salts = F.col("salts")
    return (
        salted_df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
        .join(
            replicated_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            ).drop("salts"),
            [*keys, "_salt"],
        )
        .drop("_salt")
    )


def as_of_join(
    rows: DataFrame,
    snapshots: DataFrame,
    key: str,
    attributes: Sequence[str],
    day: str,
    or_earliest: bool = False,
) -> DataFrame:
    """Add ``attributes`` and ``snapshot_date`` from the key's latest snapshot on or before ``day``.

    ``snapshots`` must have one row per key and ``batch_date``. With ``or_earliest``, a row that predates all of its
    key's snapshots falls back to the first one. Null keys match each other. Consecutive identical snapshots are
    first collapsed into validity periods, so each row is compared once per period instead of once per day.
    """
    history_window = Window.partitionBy(key).orderBy("batch_date")
    attribute_values = F.struct(*attributes)
    previous_date = F.lag("batch_date").over(history_window)
    continues_period = (F.datediff("batch_date", previous_date) == 1) & (
        attribute_values == F.lag(attribute_values).over(history_window)
    )
    period_starts = snapshots.withColumns(
        {
            "_seen_before": previous_date,
            "_seen_last": F.max("batch_date").over(Window.partitionBy(key)),
            "_continues": continues_period,
        }
    ).filter("_continues IS NOT TRUE")
    periods = period_starts.select(
        key,
        *attributes,
        F.struct(
            F.col("batch_date").alias("start"),
            F.coalesce(F.lead("_seen_before").over(history_window), "_seen_last").alias(
                "end"
            ),
            F.lead("batch_date").over(history_window).alias("next_start"),
            (F.col("_seen_before").isNull() & F.lit(or_earliest)).alias("reaches_back"),
        ).alias("_period"),
    )
    period, as_of_date = F.col("_period"), F.col(day)
    is_effective = (period["reaches_back"] | (period["start"] <= as_of_date)) & (
        period["next_start"].isNull() | (as_of_date < period["next_start"])
    )
    snapshot_date = F.when(
        period.isNotNull(),
        F.greatest(period["start"], F.least(as_of_date, period["end"])),
    )
    joined_df = lookup_join(
        rows, broadcast_if_small(periods), [key], where=is_effective
    )
    return joined_df.withColumn("snapshot_date", snapshot_date).drop("_period")


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
