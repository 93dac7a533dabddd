"""Language identification by cross-parsing.

The method is from Ziv and Merhav, "A measure of relative entropy between individual sequences" (1993). A text is parsed
greedily into the longest phrases that occur in a language's sample. Encoding a phrase costs about log2(sample length)
bits, which normalizes for different sample sizes. The language that needs the fewest bits is the prediction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from tagtable import sizing
from tagtable.llm import corpus
from tagtable.llm.arrays import flatten_strings, lengths_to_offsets, struct_array
from tagtable.llm.runtime import prepare_executors, write_checkpoint
from tagtable.llm.suffix_automaton import PADDING, SuffixAutomaton
from tagtable.llm.words import ALPHABETIC_LOWER, Words

UNDETERMINED = "und"

SAMPLE_DOCUMENTS = 256
SAMPLE_BYTES = 2**15

# Bounds the data that is collected and broadcast, since an automaton takes at most 36 bytes per sample byte.
MAX_TOTAL_SAMPLE_BYTES = 2**23

MIN_SCORE = 0.1

# Block size for vectorized parsing. Phrases never cross a block boundary.
BLOCK_BYTES = 512

_LETTER = r"\p{L}"

_AUTOMATON_SCHEMA = "lang string, text_bytes long, edges binary"


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one suffix automaton per trained language, ordered by language name."""

    automata: dict[str, SuffixAutomaton]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_documents: int = SAMPLE_DOCUMENTS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

        Each language's texts are hashed into ``sample_documents`` buckets and one text is sampled per bucket, so
        duplicates count once. The language's ``sample_bytes`` budget is split evenly across the sampled texts. The
        automata are built on the executors.
        """
        prepare_executors(labelled_docs.sparkSession)
        texts = labelled_docs.select(
            col("lang").cast("string").alias("lang"), corpus.sanitized_text()
        )
        texts = texts.where(col("lang").isNotNull() & col("text").rlike(_LETTER))
        texts = texts.withColumn("draw", xxhash64("text"))
        bucket = pmod("draw", lit(sample_documents)).alias("lot")
        sample_keys = write_checkpoint(
            texts.groupBy("lang", bucket).agg(F.min("draw").alias("draw"))
        )
        n_languages = sample_keys.select("lang").distinct().count()
        if n_languages * sample_bytes > MAX_TOTAL_SAMPLE_BYTES:
            raise ValueError(
                f"{n_languages} languages need a smaller sample_bytes than {sample_bytes}"
            )

        def build_automaton(sample: pa.Table) -> pa.Table:
            automaton = SuffixAutomaton.of(
                _sample_excerpts(
                    sample.sort_by("draw")["text"].combine_chunks(), sample_bytes
                )
            )
            edges = [automaton.edges.tobytes()]
            return pa.table(
                {
                    "lang": sample["lang"][:1],
                    "text_bytes": [automaton.text_bytes],
                    "edges": edges,
                }
            )

        sampled = texts.join(
            broadcast(sample_keys), ["lang", "draw"], "left_semi"
        ).dropDuplicates(["lang", "draw"])
        by_language = sampled.repartition(max(1, n_languages), "lang").groupBy("lang")
        return cls._from_rows(
            by_language.applyInArrow(build_automaton, _AUTOMATON_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``, to classify an unlabelled corpus."""
        return cls._from_rows(
            spark.read.parquet(path).select("lang", "text_bytes", "edges")
        )

    @classmethod
    def _from_rows(cls, automata: DataFrame) -> LanguageModel:
        return cls(
            {
                lang: SuffixAutomaton(
                    text_bytes, np.frombuffer(edges, np.int32).reshape(-1, 3)
                )
                for lang, text_bytes, edges in sorted(automata.collect())
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory, one row per language. Fails if the path already exists."""
        rows = [
            (lang, automaton.text_bytes, automaton.edges.tobytes())
            for lang, automaton in self.automata.items()
        ]
        spark.createDataFrame(rows, _AUTOMATON_SCHEMA).write.parquet(path)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns, using only the full ``text``.

        The score, from 0 to 1, is the predicted language's probability among the trained languages times the fraction
        of the text's bytes that extend a match. It is therefore low for ambiguous texts and unknown scripts. Ties go
        to the language name that sorts first. Null texts and texts without letters get ``und`` and 0, as do all texts
        if the model is empty. Each row is scored independently, including duplicates.
        """
        languages = list(self.automata)
        automata = docs.sparkSession.sparkContext.broadcast(
            list(self.automata.values())
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            lang_indices, scores = _predict_languages(texts, automata.value)
            return struct_array(
                lang_pred=pa.array([*languages, UNDETERMINED]).take(lang_indices),
                score=scores,
            )

        repartitioned = sizing.repartition_if_small(docs)
        return corpus.with_batch_columns(
            repartitioned,
            predict_batch,
            "lang_pred string, score double",
            corpus.sanitized_text(),
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the unmodified rows predicted as one of ``languages`` with a score of at least ``min_score``.

        ``languages`` defaults to all trained languages. An empty model cannot classify texts, so it only drops those
        without letters.
        """
        if not self.automata:
            return docs.where(corpus.sanitized_text().rlike(_LETTER))
        predictions = self.predict(docs.select("text", struct("*").alias("row")))
        allowed_langs = list(self.automata if languages is None else languages)
        return predictions.where(
            col("lang_pred").isin(allowed_langs) & (col("score") >= min_score)
        ).select("row.*")


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and collapse runs of ASCII digits, punctuation and whitespace into a single space."""
    return Words.split(pc.utf8_lower(texts), ALPHABETIC_LOWER).single_spaced().texts()


def _sample_excerpts(texts: pa.Array, byte_budget: int) -> bytes:
    """Concatenate equal-length excerpts from the middle of each text. Unused budget carries over to longer texts."""
    excerpts = []
    for i, text in enumerate(sorted(_normalize_texts(texts).to_pylist(), key=len)):
        excerpt_length = min(len(text), byte_budget // (len(texts) - i))
        start = (len(text) - excerpt_length) // 2
        excerpts.append(text[start : start + excerpt_length])
        byte_budget -= excerpt_length
    return b"".join(excerpts)


def _predict_languages(
    texts: pa.Array, automata: Sequence[SuffixAutomaton]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted language index and score. An index of ``len(automata)`` means undetermined."""
    lang_indices = np.full(len(texts), len(automata))
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
    if not automata or not has_letter.any():
        return lang_indices, scores
    data, offsets = flatten_strings(_normalize_texts(texts.filter(has_letter)))
    lengths = np.diff(offsets)
    pad_lengths = -lengths % BLOCK_BYTES
    is_text = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([lengths, pad_lengths]).ravel(),
    )
    padded = np.full(len(is_text), PADDING, np.uint8)
    padded[is_text] = data
    blocks = padded.reshape(-1, BLOCK_BYTES).T.copy()
    block_offsets = lengths_to_offsets(lengths + pad_lengths)[:-1] // BLOCK_BYTES

    phrase_counts = np.array(
        [
            np.add.reduceat(automaton.count_phrases(blocks), block_offsets)
            for automaton in automata
        ]
    )
    # A phrase is encoded as either a position in the sample or one of 256 literal bytes.
    bits = phrase_counts * np.log2(
        [[automaton.text_bytes + 256] for automaton in automata]
    )
    best_indices = bits.argmin(axis=0)
    probability = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
    lang_indices[has_letter] = best_indices
    scores[has_letter] = probability * (
        1 - phrase_counts[best_indices, np.arange(len(best_indices))] / lengths
    )
    return lang_indices, scores
