"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

The method is from Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (ICDE 2017).
The global shingle ordering is partitioned into fragments, which splits each set into segments (``shingles.py``). A
pair's overlap is computed per fragment, and the partial overlaps are summed. Candidate pairs are generated with the
prefix and positional filters of Xiao et al. (WWW 2008), which produce no false negatives.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle has its whole word
sequence as its only shingle. A null or blank text has an empty set and never matches. Rows with a null id never match
either. Rows that share an id are deduplicated by keeping the one with the greatest text. An empty corpus produces
empty results.

``passes`` does not affect the result. Each additional pass rescans the corpus and reduces the peak shuffle space
needed to count the shingles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tagtable.llm import corpus, shingles
from tagtable.llm.runtime import prepare_executors, write_result, write_checkpoint
from tagtable.operators.components import find_component_roots
from tagtable.operators.skew import join_dimension, join_salted

SHINGLE_WORDS = 5
THRESHOLD = 0.75
PASSES = 2

# To limit skew, the sets containing a shingle and the candidates of a set are salted into slices of about this size.
SLICE_SETS = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    passes: int = PASSES,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the minimum id in its connected component."""
    return JaccardJoin.of(
        corpus.deduplicate_by_id(docs), threshold, shingle_words, passes
    ).components()


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    passes: int = PASSES,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns."""
    docs = corpus.deduplicate_by_id(docs)
    groups = JaccardJoin.of(docs, threshold, shingle_words, passes).components()
    return corpus.exclude_doc_ids(
        docs, groups.where(col("doc_id") != col("component_id"))
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    passes: int = PASSES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its minimum document id. The first DataFrame has ``first`` < ``second``, ``overlap`` and
    ``jaccard``; it grows quadratically with the size of a near-duplicate group. The second has ``doc_id``,
    ``n_shingles`` and ``set_id``.
    """
    join = JaccardJoin.of(
        corpus.deduplicate_by_id(docs), threshold, shingle_words, passes
    )
    return join.links(), join.label_documents(
        join.sets.withColumn("set_id", col("doc_id")), "set_id"
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Checkpointed tables for one join: all ``documents``, their distinct ``sets``, and the ``segmented`` sets."""

    documents: DataFrame
    sets: DataFrame
    segmented: DataFrame
    threshold: Fraction

    @classmethod
    def of(
        cls, docs: DataFrame, threshold: float, shingle_words: int, passes: int = PASSES
    ) -> JaccardJoin:
        """Prepare the join for a corpus with unique ids."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if min(shingle_words, passes) < 1:
            raise ValueError("a shingle needs a word, and there must be a pass")
        prepare_executors(docs.sparkSession)
        threshold_ratio = Fraction(threshold).limit_denominator(10**6)
        texts = docs.select(corpus.doc_id(), corpus.sanitized_text())
        documents = write_checkpoint(
            shingles.summarize_shingle_sets(texts, shingle_words)
        )
        eligible_docs = documents.where(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        sets = write_checkpoint(
            eligible_docs.groupBy("digest", "n_shingles").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        build_segments = partial(
            shingles.segment_sets,
            texts,
            documents,
            sets,
            shingle_words,
            threshold_ratio,
            passes,
        )
        return cls(
            documents,
            sets,
            write_result(docs.sparkSession, build_segments),
            threshold_ratio,
        )

    def links(self) -> DataFrame:
        """Return every pair of distinct sets that meets the similarity threshold."""
        return self._verified(
            _generate_cross_group_pairs(
                _filter_cross_group_entries(self._prefix_entries())
            )
        )

    def components(self) -> DataFrame:
        """Label connected components, avoiding an all-pairs comparison within large near-duplicate groups.

        Each iteration compares the sets containing a shingle with only that shingle's hubs (representative sets) and
        merges the matching groups. This connects almost all near duplicates at once. When few comparisons remain, or
        iterations stop reducing them enough, all remaining cross-group candidate pairs are compared. Skipped pairs
        cannot affect the result.
        """
        entries = _filter_cross_group_entries(self._prefix_entries())
        roots = self.sets.select(
            col("doc_id").alias("node"), col("doc_id").alias("root")
        ).limit(0)
        n_comparisons = _count_comparisons(entries)
        prev_comparisons = math.inf
        comparison_budget = entries.count()
        while comparison_budget < n_comparisons <= prev_comparisons / 2:
            with_hubs = entries.withColumn("hub", explode("hubs"))
            roots = self._merged(
                roots, _select_candidate_pairs(with_hubs, col("set"), col("hub"))
            )
            remaining = entries.where(
                ~array_contains("hubs.doc_id", col("set.doc_id"))
            ).select("rank", "set")
            regrouped = _with_root(remaining, roots, "set.doc_id", "group")
            entries = _filter_cross_group_entries(
                regrouped.withColumn("set", col("set").withField("group", col("group")))
            )
            n_comparisons, prev_comparisons = _count_comparisons(entries), n_comparisons
        if n_comparisons:
            roots = self._merged(roots, _generate_cross_group_pairs(entries))
        return self.label_documents(
            _with_root(self.sets, roots, "doc_id", "component_id"), "component_id"
        )

    def label_documents(self, labelled_sets: DataFrame, label: str) -> DataFrame:
        """Assign each document the label of its set, falling back to its own id if it has no match."""
        digest = when(col("doc_id").isNotNull(), col("digest")).alias("digest")
        documents = self.documents.select("doc_id", "n_shingles", digest)
        labelled = join_salted(
            documents, labelled_sets.select("digest", label), ["digest"], "left"
        )
        return labelled.select(
            "doc_id", "n_shingles", coalesce(label, "doc_id").alias(label)
        )

    def _prefix_entries(self) -> DataFrame:
        """Build the prefix index: one row per ``set`` and ``rank`` that could be the first shared with a similar set.

        ``reach`` is the maximum size of such a similar set, given the number of shingles remaining after that rank.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        ranked = self.segmented.withColumn("ranks", flatten("segments")).withColumn(
            "shared", size("ranks")
        )
        prefix = expr(
            f"slice(ranks, 1, int(shared - (size * {numerator} + {denominator - 1}) div {denominator} + 1))"
        )
        entries = ranked.select(
            "doc_id",
            "size",
            "commonness",
            "shared",
            posexplode(prefix).alias("place", "rank"),
        )
        max_match_size = expr(
            f"bigint(shared - place) * {denominator + numerator} div {numerator} - size"
        ).alias("reach")
        set_col = struct(
            "doc_id", "size", "commonness", max_match_size, col("doc_id").alias("group")
        )
        return entries.select("rank", set_col.alias("set"))

    def _merged(self, roots: DataFrame, pairs: DataFrame) -> DataFrame:
        return find_component_roots(
            self._verified(pairs).select("first", "second").union(roots)
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the threshold.

        To limit skew, the segments of a set with many candidates are replicated once per slice of its candidates.
        """
        pairs = write_checkpoint(pairs)
        pair_counts = (
            pairs.select(explode(array("first", "second")).alias("doc_id"))
            .groupBy("doc_id")
            .count()
        )
        hot_keys = write_checkpoint(pair_counts.where(col("count") > SLICE_SETS))
        n_slices = _slice_count(coalesce("count", lit(1)))
        segments = (
            join_dimension(self.segmented, hot_keys, ["doc_id"], "left", ["doc_id"])
            .select("doc_id", "size", "segments", _explode_slices(n_slices))
            .withColumn("segments", explode("segments"))
            .withColumn("fragment", shingles.get_fragment_id(col("segments")))
        )
        segments_by_side = {}
        for side, other_side in (("first", "second"), ("second", "first")):
            with_counts = join_dimension(
                pairs,
                hot_keys.withColumnRenamed("doc_id", side),
                [side],
                "left",
                [other_side],
            )
            pairs = with_counts.withColumn(
                f"{side}_slice", pmod(xxhash64(other_side), n_slices)
            ).drop("count")
            segments_by_side[side] = segments.toDF(
                side, f"{side}_size", f"{side}_segment", f"{side}_slice", "fragment"
            )
        joined = pairs.join(segments_by_side["second"], ["second", "second_slice"])
        joined = joined.join(
            segments_by_side["first"], ["first", "first_slice", "fragment"]
        )

        partial_overlap = size(array_intersect("first_segment", "second_segment"))
        total_size = (col("first_size") + col("second_size")).alias("sizes")
        pair_overlaps = joined.groupBy("first", "second", total_size).agg(
            F.sum(partial_overlap).alias("overlap")
        )
        overlap = col("overlap")
        union_size = col("sizes") - col("overlap")
        matches = pair_overlaps.where(
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )
        return matches.select(
            "first", "second", "overlap", (overlap / union_size).alias("jaccard")
        )


def _filter_cross_group_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries that could still connect two groups, and add per-rank statistics.

    Adds the number of sets (``holders``), the largest group (``main_group``) and two representative sets (``hubs``).
    Both hubs come from the smallest groups. One has the most frequent shingles, so it is the most likely original of
    any edited copies. The other is sampled by hash, so it is likely to be one of those copies if there are many.
    """
    set_col = col("set")
    group_stats = entries.groupBy("rank", set_col.group.alias("group")).agg(
        F.count("*").alias("holders"),
        F.min(set_col["size"]).alias("least_size"),
        F.max(set_col.reach).alias("most_reach"),
        min_by(set_col, struct(-set_col.commonness, set_col.doc_id)).alias("set"),
    )
    hub_sort_keys = -set_col.commonness, xxhash64(set_col.doc_id)
    rank_stats = group_stats.groupBy("rank").agg(
        F.count("*").alias("groups"),
        F.sum("holders").alias("holders"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
        max_by("group", struct("holders", "group")).alias("main_group"),
        array(
            *(
                min_by(set_col, struct("holders", key, set_col.doc_id))
                for key in hub_sort_keys
            )
        ).alias("hubs"),
    )
    joined = join_salted(
        entries, write_checkpoint(rank_stats.where(col("groups") > 1)), ["rank"]
    )
    within_size_bounds = (set_col.reach >= col("least_size")) & (
        set_col["size"] <= col("most_reach")
    )
    return write_checkpoint(
        joined.where(within_size_bounds).select(
            "rank", "set", "holders", "main_group", "hubs"
        )
    )


def _count_comparisons(entries: DataFrame) -> float:
    """Count the pairs that ``_generate_cross_group_pairs`` would evaluate."""
    non_main_entries = entries.where(col("set.group") != col("main_group"))
    return (
        non_main_entries.agg(F.sum(col("holders").cast("double") - 1)).first()[0] or 0
    )


def _generate_cross_group_pairs(entries: DataFrame) -> DataFrame:
    """Generate all cross-group candidate pairs. At least one set in each pair must be outside the largest group."""
    n_slices = _slice_count(col("holders"))
    set_col = col("set")
    non_main_entries = entries.where(set_col.group != col("main_group")).select(
        "rank", _explode_slices(n_slices), set_col.alias("one")
    )
    salted_entries = entries.select(
        "rank",
        pmod(xxhash64(set_col.doc_id), n_slices).alias("slice"),
        set_col.alias("other"),
    )
    return _select_candidate_pairs(
        non_main_entries.join(salted_entries, ["rank", "slice"]),
        col("one"),
        col("other"),
    )


def _select_candidate_pairs(rows: DataFrame, left: Column, right: Column) -> DataFrame:
    is_candidate = (
        (left.group != right.group)
        & (left["size"] <= right.reach)
        & (right["size"] <= left.reach)
    )
    ids = left.doc_id, right.doc_id
    return (
        rows.where(is_candidate)
        .select(least(*ids).alias("first"), greatest(*ids).alias("second"))
        .distinct()
    )


def _slice_count(count: Column) -> Column:
    return ceil(count / SLICE_SETS)


def _explode_slices(n_slices: Column) -> Column:
    return explode(sequence(lit(0), n_slices - 1)).alias("slice")


def _with_root(
    rows: DataFrame, roots: DataFrame, node_col: str, name: str
) -> DataFrame:
    joined = join_salted(
        rows.withColumn("node", col(node_col)), roots, ["node"], "left"
    )
    return joined.select(*rows.columns, coalesce("root", "node").alias(name))
