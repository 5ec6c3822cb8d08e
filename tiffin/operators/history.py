"""Slowly changing dimensions (SCD Type 2): point-in-time joins, gap and overlap checks, and snapshot merges.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), or indefinitely if that is null.
When versions of a key overlap, the effective one has the latest ``valid_from``, then the highest ``version_id``.
Versions with a null key never match.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    stack,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tiffin.functions.nulls import all_not_null
from tiffin.functions.times import MICROS_PER_DAY, period_number
from tiffin.operators.dimension_keys import (
    GENERIC_KEY_COLUMNS,
    generic_key_columns,
    explode_dimension_keys,
)
from tiffin.operators.enrichment import (
    Dimension,
    Dimensions,
    deduplicate_by_key,
    move_keys_first,
)
from tiffin.operators.keys import lookup, latest_per_key, union_by_name
from tiffin.operators.ordered import LEAST, SUM, with_preceding_aggregate
from tiffin.storage.scratch import materialize

VERSION_COLUMNS = ("customer_version", "restaurant_version", "menu_version")

_VALIDITY_COLUMNS = ("valid_from", "valid_to")
_PRECEDENCE_COLUMNS = ("valid_from", "version_id")
# A key with more periods than this has its timeline split into time slots.
_LONG_TIME_LINE = 32
_PERIODS_PER_SLOT = 4


def enrich_as_of(lines: DataFrame, histories: Dimensions) -> DataFrame:
    """Enrich each line with the attributes and ids of the dimension versions effective at its order time.

    Each line appears exactly once. The added columns are null if no version is valid or the line has no timestamp.
    """
    effective_periods = materialize(
        _resolve_effective_periods(materialize(_union_valid_versions(histories)))
    )
    for (dimension, rows), version_column in zip(
        histories.described(), VERSION_COLUMNS
    ):
        dimension_periods = effective_periods.filter(
            col("dimension") == dimension.name
        ).select("version_id", *_VALIDITY_COLUMNS)
        periods = rows.select(
            "version_id", *dimension.keys, *dimension.attributes
        ).join(dimension_periods, "version_id")
        periods = periods.withColumnsRenamed(
            dimension.attributes | {"version_id": version_column}
        )
        lines = _point_in_time_join(
            lines, "order_timestamp", periods, dimension.keys, "left"
        ).drop(*_VALIDITY_COLUMNS)
    return move_keys_first(
        lines.select(*lines.drop(*VERSION_COLUMNS).columns, *VERSION_COLUMNS)
    )


def find_history_gaps_and_overlaps(
    lines: DataFrame, histories: Dimensions
) -> DataFrame:
    """Find each contiguous gap or overlap between a key's versions and count the order lines it affects."""
    boundaries = stack(lit(2), "valid_from", lit(1), "valid_to", lit(-1)).alias(
        "instant", "step"
    )
    deltas = (
        _union_valid_versions(histories)
        .select(*GENERIC_KEY_COLUMNS, boundaries)
        .filter(all_not_null("instant"))
    )
    deltas = materialize(
        deltas.groupBy(*GENERIC_KEY_COLUMNS, "instant").agg(F.sum("step").alias("step"))
    )
    running_counts = with_preceding_aggregate(
        deltas,
        "before",
        SUM,
        col("step"),
        GENERIC_KEY_COLUMNS,
        ["instant"],
        [_month_slice()],
    )

    def classify_problem(version_count: Column) -> Column:
        return when(version_count == 0, "gap").when(version_count > 1, "overlap")

    previous_count = zeroifnull("before")
    changes = running_counts.withColumn(
        "problem", classify_problem(previous_count + col("step"))
    )
    periods = _instants_to_periods(
        changes.filter(
            ~col("problem").eqNullSafe(classify_problem(previous_count))
        ).drop("step", "before")
    )
    problem_periods = materialize(
        periods.filter(
            (col("problem") == "overlap") | all_not_null("problem", "valid_to")
        )
    )

    affected_lines = _point_in_time_join(
        explode_dimension_keys(lines, histories, "order_timestamp"),
        "order_timestamp",
        problem_periods,
        GENERIC_KEY_COLUMNS,
        "inner",
    )
    start = col("valid_from").alias("period_start")
    end = col("valid_to").alias("period_end")
    by_period = union_by_name([problem_periods, affected_lines]).groupBy(
        *GENERIC_KEY_COLUMNS, start, end, "problem"
    )
    return by_period.agg(count("order_timestamp").alias("affected_lines"))


def merge_snapshot(
    dimension: Dimension,
    history: DataFrame,
    snapshot: DataFrame,
    snapshot_time: datetime,
) -> DataFrame:
    """Merge a snapshot taken at ``snapshot_time`` into the history. The merge is idempotent.

    If a key's snapshot row differs from the version effective at that time, or only one of the two exists,
    all versions valid at that time are closed and the snapshot row, if any, opens a new one with an unused id.
    Snapshot rows are deduplicated by key, keeping the row that sorts first.
    """
    keys = list(dimension.keys)
    attributes = [name for name in snapshot.columns if name not in keys]
    is_valid = all_not_null(*keys) & _is_valid_at(lit(snapshot_time))
    existing = latest_per_key(
        history.filter(is_valid), keys, _PRECEDENCE_COLUMNS, snapshot.columns
    )
    incoming = deduplicate_by_key(
        snapshot.filter(all_not_null(*keys)), keys, attributes
    )
    joined = existing.select(*keys, struct(*attributes).alias("old")).join(
        incoming.select(*keys, struct(*attributes).alias("new")), keys, "full"
    )
    new_id = (
        monotonically_increasing_id()
        + (history.agg(F.max("version_id")).first()[0] or 0)
        + 1
    )
    differences = joined.filter(~col("old").eqNullSafe(col("new")))
    changes = materialize(differences.select(*keys, "new", new_id.alias("new_id")))

    valid_to = when(is_valid & all_not_null("new_id"), snapshot_time).otherwise(
        col("valid_to")
    )
    updated_history = lookup(history, changes.drop("new"), keys).withColumn(
        "valid_to", valid_to
    )
    new_versions = changes.filter(all_not_null("new")).select(
        *keys, "new.*", col("new_id").alias("version_id")
    )
    return union_by_name(
        [updated_history, new_versions.withColumn("valid_from", lit(snapshot_time))]
    ).select(history.columns)


def classify_merge_actions(before: Dimensions, after: Dimensions) -> DataFrame:
    """Label every version in the merged histories as ``opened``, ``closed`` or ``kept``."""
    is_unchanged = col("valid_to").eqNullSafe(col("old_valid_to"))
    action = (
        when(isnull("old_version_id"), "opened")
        .when(is_unchanged, "kept")
        .otherwise("closed")
        .alias("action")
    )
    action_dfs = []
    for (dimension, merged), history in zip(after.described(), before):
        old_versions = history.selectExpr(
            "version_id", "version_id AS old_version_id", "valid_to AS old_valid_to"
        )
        attributes = merged.drop(
            "version_id", *dimension.keys, *_VALIDITY_COLUMNS
        ).columns
        joined = merged.join(old_versions, "version_id", "left")
        action_dfs.append(
            joined.select(
                *generic_key_columns(dimension),
                "old_version_id",
                action,
                *_VALIDITY_COLUMNS,
                *attributes,
            )
        )
    return union_by_name(action_dfs)


def _month_slice() -> Column:
    """Return the 30-day slice of ``instant``, used to partition the sort within a key."""
    return period_number("instant", 30 * MICROS_PER_DAY)


def _is_valid_at(instant: Column) -> Column:
    return (col("valid_from") <= instant) & (
        isnull("valid_to") | (instant < col("valid_to"))
    )


def _union_valid_versions(histories: Dimensions) -> DataFrame:
    """Union the versions of all dimensions, keeping those with non-null keys and a non-empty validity period."""
    version_dfs = (
        rows.filter(all_not_null(*dimension.keys)).select(
            *generic_key_columns(dimension), "version_id", *_VALIDITY_COLUMNS
        )
        for dimension, rows in histories.described()
    )
    return union_by_name(version_dfs).filter(_is_valid_at(col("valid_from")))


def _resolve_effective_periods(versions: DataFrame) -> DataFrame:
    """Split each key's timeline at version boundaries and assign each period its effective ``version_id``, if any."""
    counts = versions.groupBy(*GENERIC_KEY_COLUMNS).count()
    large_history_keys = materialize(
        counts.filter(col("count") > _LONG_TIME_LINE).select(*GENERIC_KEY_COLUMNS)
    )
    small_histories, large_histories = (
        lookup(versions, large_history_keys, GENERIC_KEY_COLUMNS, how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    return _resolve_small_histories(small_histories).unionByName(
        _resolve_large_histories(large_histories)
    )


def _resolve_small_histories(versions: DataFrame) -> DataFrame:
    """Resolve effective periods in a single shuffle for keys whose versions fit into one row."""
    version_list = collect_list(struct(*_PRECEDENCE_COLUMNS, "valid_to")).alias("own")
    instant = col("instant")
    boundaries = sort_array(
        array_compact(array_union("own.valid_from", "own.valid_to"))
    )
    timelines = (
        versions.groupBy(*GENERIC_KEY_COLUMNS)
        .agg(version_list)
        .withColumn("cuts", boundaries)
    )

    def is_valid(version: Column) -> Column:
        return (version.valid_from <= instant) & (
            version.valid_to.isNull() | (instant < version.valid_to)
        )

    return timelines.select("*", posexplode("cuts").alias("index", "instant")).select(
        *GENERIC_KEY_COLUMNS,
        array_max(F.filter("own", is_valid))["version_id"].alias("version_id"),
        instant.alias("valid_from"),
        get("cuts", col("index") + 1).alias("valid_to"),
    )


def _resolve_large_histories(versions: DataFrame) -> DataFrame:
    """Resolve effective periods for keys with any number of versions."""
    boundaries = versions.select(
        *GENERIC_KEY_COLUMNS,
        explode(array_compact(array(*_VALIDITY_COLUMNS))).alias("instant"),
    ).distinct()
    valid_versions = _point_in_time_join(
        boundaries, "instant", versions, GENERIC_KEY_COLUMNS, "left"
    )
    return _instants_to_periods(
        latest_per_key(
            valid_versions,
            [*GENERIC_KEY_COLUMNS, "instant"],
            _PRECEDENCE_COLUMNS,
            [*GENERIC_KEY_COLUMNS, "instant", "version_id"],
        )
    )


def _instants_to_periods(rows: DataFrame) -> DataFrame:
    """Convert each row's ``instant`` into a period that ends at the next instant for the same key."""
    with_sort_key = materialize(rows).withColumn("countdown", -unix_micros("instant"))
    periods = with_preceding_aggregate(
        with_sort_key,
        "valid_to",
        LEAST,
        col("instant"),
        GENERIC_KEY_COLUMNS,
        ["countdown"],
        [-_month_slice()],
    )
    return periods.drop("countdown").withColumnRenamed("instant", "valid_from")


def _point_in_time_join(
    rows: DataFrame,
    timestamp_column: str,
    periods: DataFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Join each row to the periods with the same key that are valid at its timestamp.

    Joining on the key alone would compare every line of a busy restaurant with its hundreds of versions.
    Instead, a key's timeline is split into slots of a few periods each, and the slot is added to the join key.

    Only long timelines are split, and their slot grids are materialized first. Spark then knows their size and
    broadcasts them, avoiding an extra shuffle of all rows just to assign slots.
    """
    min_start = F.min(unix_micros("valid_from"))
    max_start = F.max(unix_micros("valid_from"))
    slot_count = ceil(count("*") / _PERIODS_PER_SLOT)
    grid_spec = struct(
        min_start.alias("origin"),
        ((max_start - min_start) / slot_count + 1).alias("width"),
        slot_count.alias("slots"),
    )
    grids_by_key = periods.groupBy(*keys).agg(
        when(count("*") > _LONG_TIME_LINE, grid_spec).alias("grid")
    )
    grids = materialize(grids_by_key.filter(all_not_null("grid")))
    grid = col("grid")

    def get_slot_index(name: str) -> Column:
        """Map a timestamp column to its slot. The first and last slots are open-ended, and null maps to the last."""
        return greatest(
            lit(0),
            least(
                floor((unix_micros(name) - grid.origin) / grid.width), grid.slots - 1
            ),
        )

    def with_slot(df: DataFrame, slot_index: Column) -> DataFrame:
        return (
            lookup(df, grids, keys, match_nulls=True)
            .withColumn("slot", slot_index)
            .drop("grid")
        )

    slotted_periods = with_slot(
        periods, explode(sequence(*map(get_slot_index, _VALIDITY_COLUMNS)))
    )
    slotted_rows = with_slot(rows, get_slot_index(timestamp_column))
    return lookup(
        slotted_rows,
        slotted_periods,
        [*keys, "slot"],
        how,
        match_nulls=True,
        also=_is_valid_at(col(timestamp_column)),
    ).drop("slot")
