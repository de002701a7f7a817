"""Skew-tolerant deduplication and joins, for data where a single key may hold a large share of all rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.frames import unique_column_name
from rookery.schemas import GAME_KEY
from rookery.scratch import stage

ROWS_PER_SALT = 1_000
_MAX_SALTS = 20_000

# Caps the size of the hot key broadcast. Any key beyond the cap has under 1 in 50,000 of all rows.
_MAX_HOT_KEYS = 50_000


def deduplicate_games(games: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per (username, game_id) with the given columns.

    Stored rows that share the key are exact duplicates, so it is safe to project first. Duplicates within a
    partition are removed before the shuffle.
    """
    return games.select(*GAME_KEY, *columns).distinct()


def drop_exact_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate large rows by key, assuming rows that share a key are identical.

    Duplicate keys are detected from the key columns alone, and only their rows go through deduplication.
    """
    duplicate_keys = stage(
        rows.groupBy(*key).count().filter(F.col("count") > 1).select(*key)
    )
    unique_rows, duplicate_rows = (
        lookup_join(rows, duplicate_keys, key, how).select(*rows.columns)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(list(key)))


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the highest `version` for each key. Null versions rank lowest.

    Spark applies the limit in every input partition before the shuffle, so a key with many versions
    shuffles at most one row per partition.
    """
    latest_first = Window.partitionBy(*key).orderBy(*map(F.desc_nulls_last, version))
    ranked = rows.withColumn("version_rank", F.row_number().over(latest_first))
    return ranked.filter(F.col("version_rank") == 1).drop("version_rank")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a `lookup` table with one row per key, allowing Spark to split skewed partitions.

    Spark broadcasts the lookup table if it is under the session's threshold. Otherwise it shuffles both
    sides, and adaptive query execution (AQE) splits partitions that are large in bytes. AQE skips the split
    when an adjacent aggregation, such as one by player, reuses the join's partitioning, so a hash column is
    added to the join key to make the partitioning distinct. `salted_lookup_join` does not depend on AQE.
    """
    key_hash = _key_hash(rows, key)
    joined = rows.withColumn("key_hash", key_hash).join(
        lookup.withColumn("key_hash", key_hash), [*key, "key_hash"], how
    )
    return joined.drop("key_hash")


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `rows` to a `lookup` table with one row per key, salting hot keys to spread them across tasks.

    Salting is skipped if the lookup table is under the session's broadcast threshold. Otherwise the keys are
    counted first, which scans the key columns a second time; see `HotKeySalter`.
    """
    if _will_be_broadcast(lookup):
        return rows.join(lookup, list(key), how)
    salter = HotKeySalter(rows, key, unique_column_name(rows, "salt"))
    return salter.join(salter.deal(rows, salt_by), lookup, how).drop(salter.column)


class HotKeySalter:
    """Salts the hot keys of `rows`, with one salt per `ROWS_PER_SALT` rows of a key. Keys are counted once.

    If the keys have been counted already, pass those counts as `rows` and the count column's name as `weight`.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        column: str,
        weight: str | None = None,
    ):
        n_rows = F.sum(weight) if weight else F.count("*")
        self.column = column
        self._key = list(key)
        self._key_hash = _key_hash(rows, key)
        self._hot_keys = stage(
            rows.groupBy(self._key_hash.alias("key_hash"))
            .agg(
                F.least(F.ceil(n_rows / ROWS_PER_SALT), F.lit(_MAX_SALTS))
                .cast("int")
                .alias("n_salts")
            )
            .filter(F.col("n_salts") > 1)
            .orderBy(F.desc("n_salts"), "key_hash")
            .limit(_MAX_HOT_KEYS)
        )

    def deal(self, rows: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salts.

        The salt is a hash of the `salt_by` columns and the partition ID, so even exact duplicates can get
        different salts. A retried task assigns the same salts.
        """
        return self._with_salt(
            rows,
            lambda n_salts: F.pmod(F.hash(*salt_by, F.spark_partition_id()), n_salts),
        )

    def join(
        self,
        salted_rows: DataFrame,
        lookup: DataFrame,
        how: str = "left",
        n_joins: int = 1,
    ) -> DataFrame:
        """Join salted rows to a `lookup` table, replicating its rows once per salt unless it is broadcast.

        Every broadcast passes through the driver, so a loop that joins `n_joins` tables of this size
        broadcasts them only if their combined size is under the session's threshold.
        """
        if _will_be_broadcast(lookup, n_joins):
            return salted_rows.join(lookup, self._key, how)
        replicated = self._with_salt(
            lookup, lambda n_salts: F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        # Spark plans each join in a loop independently and would still broadcast without the hint.
        return salted_rows.join(
            replicated.hint("merge") if n_joins > 1 else replicated,
            [*self._key, self.column],
            how,
        )

    def _with_salt(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        hot_keys = self._hot_keys.select(F.struct("*").alias(self.column))
        hot_key = F.col(self.column)
        joined = rows.join(
            F.broadcast(hot_keys), self._key_hash == hot_key["key_hash"], "left"
        )
        return joined.withColumn(
            self.column, salt_fn(F.coalesce(hot_key["n_salts"], F.lit(1)))
        )


def _will_be_broadcast(lookup: DataFrame, n_joins: int = 1) -> bool:
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        n_joins
        * int(str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _key_hash(rows: DataFrame, key: Sequence[str]) -> Column:
    types = dict(rows.dtypes)
    return F.xxhash64(*(F.col(name).cast(types[name]) for name in key))


def lookback_join(
    rows: DataFrame,
    history: DataFrame,
    time_col: str,
    history_time_col: str,
    window_size: int,
) -> DataFrame:
    """Range join each row to the same player's `history` rows at `time_col` or up to `window_size` - 1 units earlier.

    Times are integers, bucketed by the window size so that a window overlaps at most two buckets. The join
    key is player and bucket, which spreads a high-volume account across the cluster.
    """
    window_start = F.col(time_col) - window_size + 1
    window_end = F.col(time_col)
    windows = rows.withColumn(
        "slot",
        F.explode(
            F.sequence(
                F.floor(window_start / window_size), F.floor(window_end / window_size)
            )
        ),
    )
    candidates = history.withColumn(
        "slot", F.floor(F.col(history_time_col) / window_size)
    )
    return (
        windows.join(candidates, ["username", "slot"])
        .filter(F.col(history_time_col).between(window_start, window_end))
        .drop("slot")
    )
