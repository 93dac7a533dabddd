"""Allow or block pages by URL, using explicit rules first and gradient-boosted trees as a fallback.

The host runs from the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased. The path runs from
there up to ``?``, ``#`` or the end. Both are empty for a null URL and for one without ``://``.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from tagtable.functions.columns import coalesce_zero
from tagtable.llm import corpus
from tagtable.llm.runtime import write_checkpoint
from tagtable.operators.skew import join_dimension
from tagtable.sources import files

ALLOW, BLOCK = "allow", "block"

MAX_TRAINING_URLS = 50_000
N_TREES = 16
TREE_DEPTH = 3

# Training URLs use out-of-fold suffix statistics to prevent target leakage.
_FOLDS = 5
_ALL_FOLDS = _FOLDS

# Pseudo-count that smooths each suffix's block rate towards the overall rate.
_SMOOTHING = 10


class Rule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the longest matching ``rule`` with its ``verdict``.

    Ties go to the first rule listed. ``rule`` and ``verdict`` are null if no rule matches.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    parsed = pages.withColumns({"host": _host(_url()), "path": _path(_url())})
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{host}") & col("path").startswith(path),
            lit([host + path, verdict]),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


@dataclass(frozen=True)
class UrlClassifier:
    """A gradient-boosted tree model with its suffix statistics table and the overall block rate."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_training_urls: int = MAX_TRAINING_URLS,
        n_trees: int = N_TREES,
        depth: int = TREE_DEPTH,
    ) -> UrlClassifier:
        """Train on ``url`` and the boolean label ``blocked``, dropping duplicate and unlabelled rows.

        Suffix statistics cover all rows. The trees are fitted on the ``max_training_urls`` with the smallest hashes.
        If there is only one class, it is always predicted; if there are no labels, every URL is allowed.
        """
        urls = (
            labelled.select(_url(), "blocked")
            .where(col("blocked").isNotNull())
            .distinct()
        )
        urls = write_checkpoint(
            urls.withColumn("fold", pmod(xxhash64("url"), lit(_FOLDS)).cast("int"))
        )
        block_rate = urls.agg(avg(col("blocked").cast("int"))).first()[0] or 0.0
        untrained = cls(None, write_checkpoint(_suffix_statistics(urls)), block_rate)
        if block_rate in (0.0, 1.0):
            return untrained
        sample = urls.orderBy(xxhash64("url", "blocked")).limit(max_training_urls)
        train_df = untrained._with_features(sample).select(
            "features", col("blocked").cast("double").alias("label")
        )
        estimator = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=1)
        return cls(
            estimator.fit(write_checkpoint(train_df)), untrained.suffixes, block_rate
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> UrlClassifier:
        """Load a classifier written by ``save``."""
        summary = json.loads(files.read_text(spark, f"{directory}/summary.json"))
        trees = (
            GBTClassificationModel.load(f"{directory}/trees")
            if summary["has_trees"]
            else None
        )
        return cls(
            trees, spark.read.parquet(f"{directory}/suffixes"), summary["block_rate"]
        )

    def save(self, directory: str) -> None:
        """Save the classifier to a new directory. The summary is written last, so a partial save cannot be loaded."""
        self.suffixes.write.parquet(f"{directory}/suffixes")
        if self.trees is not None:
            self.trees.save(f"{directory}/trees")
        summary = {"block_rate": self.block_rate, "has_trees": self.trees is not None}
        files.write_text_atomically(
            self.suffixes.sparkSession, json.dumps(summary), f"{directory}/summary.json"
        )

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability from 0 to 1 that ``url`` should be blocked. Null is scored as empty."""
        if self.trees is None:
            return pages.withColumn("block_score", lit(self.block_rate))
        urls = pages.select(
            _url(), lit(_ALL_FOLDS).alias("fold"), struct("*").alias("row")
        )
        predictions = self.trees.transform(self._with_features(urls))
        score_col = corpus.temp_column_name(pages, "score")
        scored = predictions.select(
            "row.*", vector_to_array(col("probability"))[1].alias(score_col)
        )
        return scored.withColumn("block_score", col(score_col)).drop(score_col)

    def _with_features(self, urls: DataFrame) -> DataFrame:
        df = urls.withColumns({"host": _host(col("url")), "path": _path(col("url"))})
        features = list(lexical_features(col("url"), col("host"), col("path")).values())
        for kind, suffix in _suffixes(col("host"), col("path")).items():
            seen_col = f"{kind}_seen"
            blocked_col = f"{kind}_blocked"
            suffix_stats = (
                self.suffixes.where(col("kind") == kind)
                .drop("kind")
                .toDF(kind, "fold", seen_col, blocked_col)
            )
            df = join_dimension(
                df.withColumn(kind, suffix),
                suffix_stats,
                [kind, "fold"],
                "left",
                identity=["url"],
            )
            fold_fraction = when(col("fold") == _ALL_FOLDS, 1.0).otherwise(
                1 - 1 / _FOLDS
            )
            features.append(floor(log1p(coalesce_zero(seen_col) / fold_fraction)))
            features.append(
                (coalesce_zero(blocked_col) + _SMOOTHING * self.block_rate)
                / (coalesce_zero(seen_col) + _SMOOTHING)
            )
        vector = array_to_vector(
            array(*(feature.cast("double") for feature in features))
        )
        return df.select(*urls.columns, vector.alias("features"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict``. A matching rule overrides the classifier.

    The classifier blocks scores above the threshold. Every row gets a verdict, including duplicates and rows with a
    null, empty or malformed URL. Empty input produces an empty result.
    """
    predicted = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return apply_rules(classifier.score(pages), rules).withColumn(
        "verdict", coalesce("verdict", predicted)
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the model features derived from the URL string alone, keyed by name."""
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(F.length(url), lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(F.length(host), lit(1)),
        "host_hyphens": count_matches(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, r"[^&]+"),
        "query_length": F.length(query),
    }


def _url() -> Column:
    return coalesce(col("url").cast("string"), lit("")).alias("url")


def _host(url: Column) -> Column:
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _path(url: Column) -> Column:
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's character distribution, in bits per character."""
    length = F.length(text)
    characters = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        characters,
        lambda character: (length - F.length(replace(text, character))) / length,
    )
    return aggregate(
        probabilities, lit(0.0), lambda acc, p: acc - coalesce_zero(p * log2(p))
    )


def _suffixes(host: Column, path: Column) -> dict[str, Column]:
    return {
        "top_domain": substring_index(host, ".", -1),
        "domain": substring_index(host, ".", -2),
        "extension": lower(regexp_extract(path, r"\.([A-Za-z0-9]{1,8})\z", 1)),
    }


def _suffix_statistics(urls: DataFrame) -> DataFrame:
    """Compute out-of-fold counts of labelled and blocked URLs for each suffix kind, suffix and fold."""
    suffixes = _suffixes(_host(col("url")), _path(col("url")))
    suffix_map = create_map(
        *(part for kind, suffix in suffixes.items() for part in (lit(kind), suffix))
    )
    exploded = urls.select(
        explode(suffix_map).alias("kind", "suffix"), "fold", "blocked"
    )
    counts = exploded.groupBy("kind", "suffix", "fold").agg(
        count("*").alias("seen"), count_if("blocked").alias("bad")
    )
    other_folds = array_remove(sequence(lit(0), lit(_ALL_FOLDS)), col("fold"))
    out_of_fold = counts.withColumn("fold", explode(other_folds)).groupBy(
        "kind", "suffix", "fold"
    )
    return out_of_fold.agg(F.sum("seen").alias("seen"), F.sum("bad").alias("blocked"))
