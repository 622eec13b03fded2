"""Salted joins for skewed data, where a few keys (such as the carrier bag product) account for many of the rows.

Adaptive query execution (AQE) splits a partition only once it is very large, and never in a stateful stream.
These operators detect the hot keys first, salt their rows across all partitions, and replicate only the
lookup rows for those keys.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import sum_by

# Capping the number of hot keys bounds both the sketch size and the replicated lookup rows.
MAX_HOT_KEYS = 1000
# Target number of rows per salt value when a key's row count is known.
ROWS_PER_SALT = 256
# Sorting or aggregating this many narrow rows takes about 100 MB per task.
ROWS_PER_TASK = 300_000
# Upper limit on the task count, unless the session is configured with more shuffle partitions.
MAX_TASKS = 20_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that targets at most ``ROWS_PER_TASK`` rows per task and uses every core."""
    required_tasks = min(
        row_count // ROWS_PER_TASK + 1, max(MAX_TASKS, shuffle_partitions(spark))
    )
    return max(required_tasks, spark.sparkContext.defaultParallelism)


def hot_keys(
    rows: DataFrame, *columns: str, tasks: int | None = None
) -> dict[str, list]:
    """Find each column's values, including null, that are frequent enough to fill half a partition, in one pass."""
    (hot_values,) = rows.select(
        *(hot_values_agg(rows.sparkSession, column, tasks=tasks) for column in columns)
    ).collect()
    return dict(zip(columns, hot_values))


def hot_values_agg(
    spark: SparkSession,
    column: str,
    counters: int = 10 * MAX_HOT_KEYS,
    tasks: int | None = None,
) -> Column:
    """Build the aggregate used by ``hot_keys``, from a top-k sketch that tracks at most ``counters`` values."""
    max_keys = min(
        2 * (tasks or shuffle_partitions(spark)), MAX_HOT_KEYS, counters // 3
    )
    top_k_sql = f"approx_top_k({column}, {max_keys}, {min(10 * max_keys, counters)})"
    return F.expr(
        f"filter({top_k_sql}, entry -> entry.count * {max_keys} > count(*)).item"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot: Collection,
    spread_by: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Inner- or left-join on ``on``, salting the rows whose first join key is in ``hot``.

    The result matches an unsalted join regardless of ``hot``. The salt is a hash of ``spread_by``, which should vary
    across a hot key's rows. Deriving it from the data keeps partitioning deterministic when rows are recomputed.

    If ``tasks`` is set, the join runs in that many partitions, which AQE does not coalesce.
    """
    join_keys = list(on)
    if hot:
        num_salts = 4 * (tasks or shuffle_partitions(rows.sparkSession))
        is_hot = _is_hot(on[0], hot)
        rows = _add_salt(rows, is_hot, spread_by, num_salts)
        lookup = lookup.withColumn(
            "salt",
            F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
        )
        join_keys.append("salt")
    if tasks:
        rows = rows.repartition(tasks, *join_keys)
        lookup = lookup.repartition(tasks, *join_keys)
    joined_df = rows.join(lookup, join_keys, how)
    return joined_df.drop("salt") if hot else joined_df


def salted_sum(
    rows: DataFrame,
    keys: Sequence[str],
    partition_keys: Sequence[str],
    hot: Collection,
    spread_by: str,
    tasks: int,
) -> DataFrame:
    """Compute ``sum_by`` for nearly unique keys, salting the rows whose first key is in ``hot``.

    Map-side aggregation of such rows would only fill each task's memory with its entire input, so they are first
    repartitioned into ``tasks`` partitions. The result has the same number of partitions, hashed by
    ``partition_keys``, so joining or grouping on those keys needs no further shuffle.
    """
    salted_df = _add_salt(rows, _is_hot(keys[0], hot), spread_by, tasks).repartition(
        tasks, *keys, "salt"
    )
    partial_sums_df = sum_by(salted_df, [*keys, "salt"])
    return sum_by(partial_sums_df.repartition(tasks, *partition_keys), keys)


def _is_hot(key: str, hot: Collection) -> Column:
    return F.isnull(key) | F.col(key).isin(
        [value for value in hot if value is not None]
    )


def _add_salt(
    rows: DataFrame, is_hot: Column, spread_by: str, num_salts: int
) -> DataFrame:
    return rows.withColumn(
        "salt", F.when(is_hot, F.pmod(F.hash(spread_by), F.lit(num_salts))).otherwise(0)
    )


def salted_join_by_count(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    count: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted join using the per-key counts of ``rows`` stored in the ``count`` column of ``lookup``.

    No sketch is needed, and each hot key gets a number of salts proportional to its count. The result matches
    an unsalted join even if the counts are wrong. ``lookup`` is scanned twice.
    """
    max_salts = 4 * shuffle_partitions(rows.sparkSession)
    num_salts = F.least(F.ceil(F.max(count) / ROWS_PER_SALT), F.lit(max_salts)).cast(
        "int"
    )
    salt_counts_df = (
        lookup.where(F.col(count) > ROWS_PER_SALT)
        .groupBy(key)
        .agg(num_salts.alias("salts"))
    )
    hot_df = F.broadcast(
        salt_counts_df.orderBy(F.desc("salts"), key).limit(MAX_HOT_KEYS)
    )
    salted_df = rows.join(hot_df, key, "left").withColumn(
        "salt", F.pmod(F.hash(spread_by), F.expr("coalesce(salts, 1)"))
    )
    replicated_df = lookup.join(hot_df, key, "left").withColumn(
        "salt", F.expr("explode(sequence(0, coalesce(salts, 1) - 1))")
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [key, "salt"], how)
        .drop("salt")
    )
