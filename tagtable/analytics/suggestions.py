"""Tag recommendations for devices, using association rules mined from tag co-occurrence."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_min,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from tagtable import sizing
from tagtable.analytics.classifiers import Predictions
from tagtable.functions.ids import is_held_out
from tagtable.functions.tags import explode_with_header, set_id, tag_count
from tagtable.operators.cooccurrence import count_devices_per_tag, count_tag_pairs
from tagtable.operators.ordering import OrderedGroups
from tagtable.operators.skew import join_dimension
from tagtable.scratch import materialize, materialize_if_large

log = logging.getLogger(__name__)

# Smoothing term added to a tag's device count, to reduce the confidence of low-support rules.
PRIOR_HOLDERS = 10

RULES_PER_CHUNK = 8


def suggest_tags(
    devices: DataFrame, prefix: str = "int:", count: int = 5
) -> Predictions:
    """Recommend the top ``count`` new tags under ``prefix``, best first, for each device with a tag under it.

    For held-out devices with several matching tags, one (``hidden_tag``) is withheld from the model. The quality
    metric is the hit rate: the fraction of withheld tags that appear in their device's suggestions.
    """
    training = materialize(
        _hold_out_one_tag(devices, prefix).withColumn("set_id", set_id("tag"))
    )
    distinct_sets = training.select("set_id", "tag").distinct()
    top_tags = materialize_if_large(
        _select_top_candidates(distinct_sets, _rank_association_rules(training), count)
    )
    suggested = join_dimension(
        training.drop("tag"), top_tags, ["set_id"], identity=["did"]
    )
    predictions = materialize(suggested.select("did", "hidden_tag", "suggested"))
    is_hit = array_contains("suggested", col("hidden_tag")).cast("double")
    hit_rate = predictions.agg(avg(is_hit)).collect()[0][0]
    log.info("share of hidden tags recovered: %s", hit_rate)
    return Predictions(predictions, hit_rate)


def _hold_out_one_tag(devices: DataFrame, prefix: str) -> DataFrame:
    filtered = devices.select(
        "did", F.filter("tag", lambda tag: tag.startswith(prefix)).alias("tag")
    )
    hashed_tags = transform(
        "tag",
        lambda tag: struct(md5(concat("did", tag)).alias("draw"), tag.alias("tag")),
    )
    hidden_tag = when(
        (tag_count("tag") > 1) & is_held_out("did"), array_min(hashed_tags)["tag"]
    )
    return (
        filtered.where(tag_count("tag") > 0)
        .withColumn("hidden_tag", hidden_tag)
        .withColumn("tag", array_except("tag", array("hidden_tag")))
    )


def _rank_association_rules(training: DataFrame) -> DataFrame:
    """Rank ``cue -> candidate`` rules by descending confidence per antecedent (``cue``) and split them into pages.

    The empty antecedent matches every device and ranks all tags by popularity, as a fallback below every learned
    rule. Each tag also implies itself with confidence 1, which is higher than that of any learned rule.
    """
    directed = stack(lit(2), "tag_a", "n_a", "tag_b", "tag_b", "n_b", "tag_a").alias(
        "tag", "n", "candidate"
    )
    learned_rules = count_tag_pairs(training, min_devices=2).select("n_both", directed)
    learned_rules = learned_rules.select(
        "tag", "candidate", col("n_both") / (col("n") + PRIOR_HOLDERS)
    )
    popularity_rules = count_devices_per_tag(training).select(
        lit(None), "tag", -1 / col("n_devices")
    )
    identity_rules = count_devices_per_tag(training).select("tag", "tag", lit(1.0))
    rules = (
        learned_rules.union(popularity_rules)
        .union(identity_rules)
        .toDF("tag", "candidate", "confidence")
    )
    rules = rules.select(
        struct("tag").alias("cue"), "candidate", (-col("confidence")).alias("doubt")
    )
    ranked = OrderedGroups.of_any_size(
        materialize_if_large(rules), ["cue"], ["doubt", "candidate"]
    ).numbered("rank")
    return materialize(
        ranked.rows.withColumn("page", ceil(col("rank") / RULES_PER_CHUNK))
    )


def _select_top_candidates(
    tag_sets: DataFrame, rules: DataFrame, count: int
) -> DataFrame:
    """Select each tag set's top candidates by maximum rule confidence. Its existing tags rank first and are skipped.

    A set of n tags needs only the top n + count rules per antecedent. This pruning is exact: any later rule is
    outranked by at least ``count`` rules whose candidates are not in the set.
    """
    max_rank = col("n_tags") + count
    antecedents = (
        sizing.repartition_across_cores(tag_sets, "set_id")
        .select(
            "set_id",
            size("tag").alias("n_tags"),
            explode_with_header("tag").alias("tag"),
        )
        .select("set_id", "n_tags", struct("tag").alias("cue"))
    )
    page_counts = materialize_if_large(
        rules.groupBy("cue").agg(F.max("page").alias("n_pages"))
    )
    page = explode(sequence(lit(1), least(ceil(max_rank / RULES_PER_CHUNK), "n_pages")))
    pages = join_dimension(
        antecedents, page_counts, ["cue"], identity=["set_id"]
    ).withColumn("page", page)
    matched_rules = join_dimension(
        pages, rules, ["cue", "page"], identity=["set_id"]
    ).where(col("rank") <= max_rank)
    candidates = matched_rules.groupBy("set_id", "n_tags", "candidate").agg(
        F.min("doubt").alias("doubt")
    )
    sorted_candidates = sort_array(collect_list(struct("doubt", "candidate")))[
        "candidate"
    ]
    top_tags = F.slice(sorted_candidates, col("n_tags") + 1, count)
    return (
        candidates.groupBy("set_id", "n_tags")
        .agg(top_tags.alias("suggested"))
        .drop("n_tags")
    )
