"""Data quality and dry-run reports for feeds, computed before anything is written."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from tagtable import sizing
from tagtable.functions.columns import is_true, coalesce_zero
from tagtable.functions.ids import canonical_id, is_valid_id
from tagtable.functions.tags import empty_if_null, split_tags, to_tag_set
from tagtable.functions.values import exceeds_int32
from tagtable.operators.feeds import (
    APPEND,
    REMOVE,
    UPSERT,
    mode_from_flags_expr,
    parse_operation_expr,
    get_tag_assignments,
    join_run_metadata,
)
from tagtable.operators.validation import REJECT_REASON
from tagtable.sources.json_lines import parse_feed_lines

INVALID_MODE = "invalid"


def load_run_report(runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Dry-run each Parquet load and report its effective mode, record counts and whether it would succeed.

    ``operation_ignored`` flags a costly mistake: requesting an append or removal without the flag that enables it,
    which causes the feed's tags to overwrite the stored ones.
    """
    counts = feed.groupBy("run_id").agg(
        count("*").alias("n_records"),
        count_if(~is_valid_id("did")).alias("n_bad_did"),
        count_if(exceeds_int32("os")).alias("n_wide_os"),
        count_if(col("os").isNull()).alias("n_null_os"),
        count_distinct(when(is_valid_id("did"), canonical_id("did"))).alias("n_keys"),
    )
    mode = mode_from_flags_expr("api_type", "operation")
    is_upsert = is_true(mode == UPSERT)
    n_bad_os = coalesce_zero(
        col("n_wide_os") + when(is_upsert, 0).otherwise(col("n_null_os"))
    )
    return (
        runs.where(~col("is_json"))
        .join(counts, "run_id", "left")
        .select(
            "run_id",
            coalesce(mode, lit(INVALID_MODE)).alias("load_mode"),
            (
                is_upsert
                & is_true(parse_operation_expr("operation").isin(APPEND, REMOVE))
            ).alias("operation_ignored"),
            coalesce_zero("n_records").alias("n_records"),
            coalesce_zero("n_bad_did").alias("n_bad_did"),
            n_bad_os.alias("n_bad_os"),
            coalesce_zero("n_keys").alias("n_keys"),
            (mode.isNotNull() & (coalesce_zero("n_bad_did") + n_bad_os == 0)).alias(
                "loadable"
            ),
        )
    )


def json_run_report(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Dry-run each JSON load and report its mode, non-blank and invalid line counts, and whether it would succeed."""
    is_valid = col(REJECT_REASON).isNull()
    counts = (
        parse_feed_lines(lines.select("run_id", "line"))
        .groupBy("run_id")
        .agg(
            count("*").alias("n_records"),
            count(REJECT_REASON).alias("n_unsound"),
            count_if(is_valid & col("os").isNull()).alias("n_null_os"),
        )
    )
    mode = mode_from_flags_expr("api_type", "operation")
    n_bad = coalesce_zero(
        col("n_unsound") + when(mode == UPSERT, 0).otherwise(col("n_null_os"))
    )
    return (
        runs.where("is_json")
        .join(counts, "run_id", "left")
        .select(
            "run_id",
            coalesce(mode, lit(INVALID_MODE)).alias("load_mode"),
            coalesce_zero("n_records").alias("n_records"),
            n_bad.alias("n_bad_records"),
            (mode.isNotNull() & (n_bad == 0)).alias("loadable"),
        )
    )


def rejects_by_provider(rejects: DataFrame, runs: DataFrame) -> DataFrame:
    """Count rejected records and affected runs per provider and reason, with the first ``seq`` as an example."""
    per_run = rejects.groupBy("run_id", REJECT_REASON).agg(
        count("*").alias("n_records"), F.min("seq").alias("seq")
    )
    return (
        per_run.join(runs.select("run_id", "provider"), "run_id", "left")
        .groupBy("provider", col(REJECT_REASON).alias("reason"))
        .agg(
            F.sum("n_records").alias("n_records"),
            count("*").alias("n_runs"),
            F.min("seq").alias("first_seq"),
        )
    )


def find_feed_key_conflicts(feed: DataFrame) -> DataFrame:
    """Find devices with conflicting tag sets or OS codes within a run, where the result depends on record order."""
    per_device = (
        feed.where(is_valid_id("did"))
        .groupBy("run_id", canonical_id("did").alias("did"))
        .agg(
            count_distinct("seq").alias("n_records"),
            # Wrap in a struct so that null counts as a distinct value.
            count_distinct(struct(to_tag_set(split_tags("tags")))).alias("n_tag_sets"),
            count_distinct(struct("os")).alias("n_os"),
        )
    )
    return per_device.where((col("n_tag_sets") > 1) | (col("n_os") > 1))


def provider_contribution(
    devices: DataFrame, feed: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count each provider's devices and (device, tag) pairs, and how many pairs are new or exclusive to it.

    Feed and stored pairs are grouped in one shuffle on (device, tag), which avoids skew from devices with many tags.
    """
    assignments = sizing.repartition_if_small(
        get_tag_assignments(join_run_metadata(feed, runs, "provider"), "provider")
    )
    # Add a sentinel row with a null tag to count the device itself.
    tags_with_sentinel = explode(
        array_append(empty_if_null("tag"), lit(None).cast("string"))
    ).alias("tag")
    combined = assignments.select(
        "did", tags_with_sentinel, struct("provider").alias("giver")
    ).unionByName(
        devices.select("did", explode("tag").alias("tag")), allowMissingColumns=True
    )
    pairs = combined.groupBy("did", "tag").agg(
        collect_set("giver").alias("givers"),
        bool_or(col("giver").isNull()).alias("is_stored"),
    )
    is_pair = col("tag").isNotNull()
    return (
        pairs.select(
            "tag", "is_stored", size("givers").alias("n_givers"), inline("givers")
        )
        .groupBy("provider")
        .agg(
            count_if(~is_pair).alias("n_devices"),
            count_if(is_pair).alias("n_pairs"),
            count_if(is_pair & ~col("is_stored")).alias("n_new"),
            count_if(is_pair & (col("n_givers") == 1)).alias("n_exclusive"),
        )
    )
