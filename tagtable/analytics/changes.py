"""Change analysis for a mixed-operation feed applied to a device table: net changes, rollbacks and state history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tagtable.functions.columns import coalesce_zero
from tagtable.functions.tags import tag_difference
from tagtable.functions.times import utc_day
from tagtable.operators.cooccurrence import count_devices_per_tag
from tagtable.operators.feeds import (
    MIN_POSITION,
    POSITION,
    build_mutation_log,
    join_run_metadata,
)
from tagtable.operators.history import (
    compute_membership_deltas,
    compute_membership_intervals,
)
from tagtable.operators.ordering import OrderedGroups
from tagtable.operators.skew import join_dimension
from tagtable.operators.tag_changes import (
    compute_net_changes,
    pack_changes,
    apply_change_to_tags,
)
from tagtable.scratch import materialize_if_large


def table_change_feed(devices: DataFrame, feed: DataFrame) -> DataFrame:
    """Return inserted and updated devices with added and removed tags and old and new OS codes, excluding no-ops."""
    old, change = col("old"), col("change")
    joined = (
        pack_changes(compute_net_changes(build_mutation_log(feed)), "change")
        .join(_select_stored_state(devices), "did", "left")
        .withColumn("new_tag", apply_change_to_tags(old["tag"], change))
    )
    is_changed = (
        old.isNull()
        | ~old["tag"].eqNullSafe(col("new_tag"))
        | ~old["os"].eqNullSafe(change["os"])
    )
    return joined.where(is_changed).select(
        "did",
        when(old.isNull(), "insert").otherwise("update").alias("change_kind"),
        tag_difference("new_tag", old["tag"]).alias("added"),
        tag_difference(old["tag"], "new_tag").alias("removed"),
        old["os"].alias("old_os"),
        change["os"].alias("new_os"),
    )


def roll_back_provider(
    devices: DataFrame, feed: DataFrame, runs: DataFrame, provider: str
) -> DataFrame:
    """Compute the corrections that roll back all of one provider's records from the loaded table.

    ``devices`` is the table before the feed was applied. Devices created only by this provider are marked for deletion;
    other affected devices are marked for overwrite with the returned ``tag`` and ``os``.
    """
    full_log = build_mutation_log(
        join_run_metadata(feed, runs, "provider", how="left"), keep=["provider"]
    )
    log = _filter_log_by_ids(
        full_log, _distinct_ids(full_log.where(col("provider") == provider))
    )
    other_providers_log = log.where(~col("provider").eqNullSafe(provider))
    old = col("old")
    actual = col("actual")
    desired = col("wanted")
    rolled_back = (
        pack_changes(compute_net_changes(log), "actual")
        .join(
            pack_changes(compute_net_changes(other_providers_log), "wanted"),
            "did",
            "left",
        )
        .join(_select_stored_state(devices), "did", "left")
        .withColumns(
            {
                "tag": apply_change_to_tags(old["tag"], desired),
                "os": coalesce(desired["os"], old["os"]),
            }
        )
    )
    should_delete = old.isNull() & desired.isNull()
    is_unchanged = col("tag").eqNullSafe(
        apply_change_to_tags(old["tag"], actual)
    ) & col("os").eqNullSafe(actual["os"])
    correction = when(should_delete, "delete").otherwise("overwrite")
    return rolled_back.where(should_delete | ~is_unchanged).select(
        "did", correction.alias("correction"), "tag", "os"
    )


def tag_membership_history(feed: DataFrame) -> DataFrame:
    """Return each continuous (device, tag) membership interval, from ``from_seq`` to ``to_seq`` (null if open)."""
    intervals = compute_membership_intervals(build_mutation_log(feed))
    return intervals.withColumnsRenamed({"gained_at": "from_seq", "lost_at": "to_seq"})


def daily_audience_size(
    devices: DataFrame, feed: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return devices gained, devices lost and end-of-day audience size for each UTC load day and changed tag."""
    log = _build_log_by_run_start(feed, runs)
    affected_devices = devices.join(log.select("did").distinct(), "did", "left_semi")
    daily_deltas = (
        compute_membership_deltas(
            affected_devices, compute_net_changes(log, ["did", "step"])
        )
        .where(col("step") != MIN_POSITION)
        .groupBy("did", "tag", utc_day(timestamp_micros("step")).alias("load_day"))
        .agg(F.sum("change").alias("change"))
        .where(col("change") != 0)
        .groupBy("tag", "load_day")
        .agg(
            count_if(col("change") > 0).alias("n_gained"),
            count_if(col("change") < 0).alias("n_lost"),
        )
    )
    # Window partitions stay small: each tag has one row per day, regardless of its device count.
    growth = F.sum(col("n_gained") - col("n_lost")).over(
        Window.partitionBy("tag").orderBy("load_day")
    )
    return daily_deltas.join(count_devices_per_tag(devices), "tag", "left").select(
        "load_day",
        "tag",
        "n_gained",
        "n_lost",
        (coalesce_zero("n_devices") + growth).alias("n_devices"),
    )


def lookup_as_of_request(
    devices: DataFrame, feed: DataFrame, runs: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return the expected result of each logged lookup, given the runs started as of the request time.

    No point-in-time snapshots are built. Each device's history is converted to tag count deltas, and a running sum
    is computed over the union of deltas and requests.
    """
    requests = lookups.select(
        "did", unix_micros("ts").alias("step"), "request_id"
    ).distinct()
    ids = _distinct_ids(lookups)
    requested_devices = devices.join(ids, "did", "left_semi")
    log = _filter_log_by_ids(_build_log_by_run_start(feed, runs), ids)
    existence_markers = requested_devices.select(
        "did", lit(MIN_POSITION).alias("step")
    ).union(log.select("did", "step"))
    deltas = (
        compute_membership_deltas(
            requested_devices, compute_net_changes(log, ["did", "step"])
        )
        .drop("tag")
        .unionByName(existence_markers.withColumn("change", lit(0)))
        .groupBy("did", "step")
        .agg(F.sum("change").alias("change"))
    )
    # Deltas have a null request id and nulls sort first, so a request sees runs with the same timestamp.
    timeline = materialize_if_large(
        requests.unionByName(deltas, allowMissingColumns=True)
    )
    running_totals = (
        OrderedGroups.of_any_size(timeline, ["did"], ["step", "request_id"])
        .running_sum("n_tags", coalesce_zero("change"))
        .latest("last_change", col("change"))
    )
    return running_totals.rows.where(col("request_id").isNotNull()).select(
        "request_id",
        "did",
        col("last_change").isNotNull().alias("found"),
        col("n_tags").cast("int"),
    )


def summarize_changes_by_step(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Count devices created and tags added and removed per ``step`` of successive net changes, omitting no-op steps."""
    first_steps = changes.groupBy("did").agg(F.min("step").alias("step"))
    created = first_steps.join(devices, "did", "left_anti").select(
        "step", lit(0).alias("change")
    )
    deltas = (
        compute_membership_deltas(
            devices.join(first_steps, "did", "left_semi"), changes
        )
        .groupBy("did", "tag", "step")
        .agg(F.sum("change").alias("change"))
        .where((col("step") != MIN_POSITION) & (col("change") != 0))
    )
    signs = {"n_created": 0, "n_gained": 1, "n_lost": -1}
    counts = (
        count_if(col("change") == sign).alias(name) for name, sign in signs.items()
    )
    return deltas.select("step", "change").union(created).groupBy("step").agg(*counts)


def _select_stored_state(devices: DataFrame) -> DataFrame:
    return devices.select("did", struct("tag", "os").alias("old"))


def _distinct_ids(df: DataFrame) -> DataFrame:
    return materialize_if_large(df.select("did").distinct())


def _filter_log_by_ids(log: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter the log to the given device ids. Filtering first is far cheaper than aggregating the full log."""
    return materialize_if_large(
        join_dimension(log, ids, ["did"], "left_semi", identity=[POSITION])
    )


def _build_log_by_run_start(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the mutation log with ``step`` set to each record's run start time in microseconds."""
    timestamped = join_run_metadata(feed, runs, "started_at").withColumn(
        "step", unix_micros("started_at")
    )
    return build_mutation_log(timestamped, keep=["step"])
