"""Group rare spelling variants under more frequent words at edit distance 1 (their neighbours).

1. Count the words with Spark.
2. Split the vocabulary into candidate lists of bounded size, such that any two neighbours share a list. Each list
   starts as all words of two consecutive lengths. A single edit leaves one half of a word unchanged, so oversized lists
   are split repeatedly into lists of words that match on one half. This handles skew, such as a prefix shared by a
   third of all words.
3. Sort and scan the lists on the executors (`edit_scan`). Tasks emit only each word's neighbour count and best
   neighbour, never the pairs themselves.
4. Resolve each word's chain of preferred forms to its root by pointer jumping.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.llm.arrays import find_runs
from bourselake.llm.edit_scan import SortedWordLists
from bourselake.llm.frames import open_corpus_steps
from bourselake.operators.joins import look_up
from bourselake.storage.scratch import StepMaterializer

LATIN_1_WORD = r"[A-Za-zÀ-ÿ]+"

# Larger lists are split, unless their words differ at only one position; the alphabet then bounds their size.
MAX_WORDS_PER_LIST = 1000

# A list contains the words of `length` or `length + 1` characters with prefix `head` and suffix `tail`.
_LIST_KEYS = ("length", "head", "tail")
_INFIX_LENGTH = "(length - length(head) - length(tail))"
_NEIGHBOUR_SCHEMA = "word string, n_near bigint, best string, best_n bigint"

# Lists are hashed into buckets for scanning, with one bucket for this many vocabulary words.
_WORDS_PER_BUCKET = 10_000


def explode_words(docs: DataFrame, pattern: str = LATIN_1_WORD) -> DataFrame:
    """Replace `text` with a `word` column, one row per match of `pattern`, with A-Z lowercased.

    Null or empty text produces no rows. Other columns are repeated for each word.
    """
    lowercased = F.translate(
        "text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return docs.withColumn(
        "word", F.explode(F.regexp_extract_all(lowercased, F.lit(pattern), 0))
    ).drop("text")


def _split_lists(entries: DataFrame) -> DataFrame:
    """Assign each word to two sublists: one for an edit in the second half of its infix, and one for the first half."""
    midpoint_expr = f"int(length(head) + {_INFIX_LENGTH} DIV 2)"
    split_expr = f"stack(2, left(word, {midpoint_expr}), tail, head, right(word, length - {midpoint_expr})) AS (head, tail)"
    return entries.selectExpr("word", "n", "length", split_expr)


def _build_bounded_lists(
    vocabulary: DataFrame, list_words: int, steps: StepMaterializer
) -> DataFrame:
    """Return each `word` and its count `n` once for every candidate list it belongs to."""
    lengths_expr = "explode(array(length(word) - 1, length(word))) AS length"
    entries = vocabulary.selectExpr(
        "word", "n", lengths_expr, "'' AS head", "'' AS tail"
    )
    finalized = entries.limit(0)
    while True:
        list_sizes = entries.where(f"{_INFIX_LENGTH} > 1").groupBy(*_LIST_KEYS).count()
        oversized = steps.table(
            list_sizes.where(F.col("count") > list_words).drop("count")
        )
        if oversized.isEmpty():
            return finalized.unionByName(entries)
        finalized = finalized.unionByName(
            look_up(entries, oversized, _LIST_KEYS, "left_anti", spread_by="word")
        )
        entries = steps.table(
            _split_lists(
                look_up(entries, oversized, _LIST_KEYS, "left_semi", spread_by="word")
            )
        )


def _scan_bucket(entries: pa.Table) -> pa.Table:
    """Return `_NEIGHBOUR_SCHEMA` rows for a bucket of complete lists, comparing words by their infixes only.

    Two neighbours can share several lists. To avoid double counting, the pair only counts in the list whose `length`
    is that of the shorter word and whose infix contains their first difference.
    """
    entries = entries.sort_by([("list", "ascending"), ("middle", "ascending")])
    counts, is_short, has_tail = (
        entries[name].to_numpy() for name in ("n", "is_short", "has_tail")
    )
    infixes = entries["middle"].to_pylist()
    list_ids = entries["list"].combine_chunks().dictionary_encode().indices
    left, right = SortedWordLists(
        infixes, find_runs(list_ids.to_numpy())[1]
    ).one_edit_apart()
    is_prefix = np.array(
        [infixes[j].startswith(infixes[i]) for i, j in zip(left, right)], bool
    )
    pair_mask = (is_short[left] | is_short[right]) & ~(has_tail[left] & is_prefix)
    word_idx = np.append(left[pair_mask], right[pair_mask])
    neighbour_idx = np.append(right[pair_mask], left[pair_mask])
    words = entries["word"]
    order = np.lexsort(
        (pc.rank(words).to_numpy()[neighbour_idx], -counts[neighbour_idx], word_idx)
    )
    run_starts, n_neighbours = find_runs(word_idx[order])
    word_idx = word_idx[order[run_starts]]
    best_idx = neighbour_idx[order[run_starts]]
    return pa.table(
        {
            "word": words.take(word_idx),
            "n_near": n_neighbours,
            "best": words.take(best_idx),
            "best_n": counts[best_idx],
        }
    )


def _find_neighbours(entries: DataFrame, n_buckets: int) -> DataFrame:
    """For each word with neighbours, return their number and the most frequent with its count (`_NEIGHBOUR_SCHEMA`)."""
    scan_input = entries.selectExpr(
        "word",
        "n",
        "concat_ws(' ', length, length(head), head || tail) AS list",
        "substr(word, length(head) + 1, length(word) - length(head) - length(tail)) AS middle",
        "length(word) = length AS is_short",
        "tail != '' AS has_tail",
    )
    buckets = scan_input.withColumn(
        "bucket", F.pmod(F.xxhash64("list"), F.lit(n_buckets))
    ).groupBy("bucket")
    return (
        buckets.applyInArrow(_scan_bucket, _NEIGHBOUR_SCHEMA)
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.min(F.struct(-F.col("best_n"), "best"))["best"].alias("best"),
            F.max("best_n").alias("best_n"),
        )
    )


def _resolve_roots(forms: DataFrame, steps: StepMaterializer) -> DataFrame:
    """Return `word` and `root` for each word with a `form`. Each pointer-jumping pass doubles the distance covered."""
    pointers = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = steps.table(
            pointers.join(pointers.toDF("root", "further"), "root", "left")
        )
        if next_hops.where("further IS NOT NULL").isEmpty():
            return pointers
        pointers = next_hops.selectExpr("word", "coalesce(further, root) AS root")


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    list_words: int = MAX_WORDS_PER_LIST,
) -> DataFrame:
    """Build a vocabulary from the `word` column and map each word to its likely canonical spelling.

    The vocabulary contains the words with at least `min_length` code points and a row count `n` of at least
    `min_count`. Two words are neighbours if they differ by one code point insertion, deletion or substitution, and
    `n_near` is a word's neighbour count. `form` is its most frequent neighbour, with ties broken by code-point order,
    provided that neighbour's count `form_n` is at least `dominance` times `n`; otherwise both are null. `root` is the
    end of the chain of forms, or the word itself if it has no form.

    Duplicate rows are counted and null words are ignored. Words are compared in full, regardless of length. Empty
    input produces no rows. Other columns and `list_words` do not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, so the dominance must be above 1."
        )
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    with open_corpus_steps(occurrences, "spellings") as steps:
        vocabulary = steps.table(counts.where(F.col("n") >= min_count))
        neighbours = _find_neighbours(
            _build_bounded_lists(vocabulary, list_words, steps),
            vocabulary.count() // _WORDS_PER_BUCKET + 1,
        )
        is_dominant = F.col("best_n") >= F.col("n") * dominance
        forms = steps.table(
            vocabulary.join(neighbours, "word", "left").select(
                "word",
                "n",
                "n_near",
                F.when(is_dominant, F.col("best")).alias("form"),
                F.when(is_dominant, F.col("best_n")).alias("form_n"),
            )
        )
        return steps.result(
            forms.join(_resolve_roots(forms, steps), "word", "left").selectExpr(
                "word",
                "form",
                "coalesce(root, word) AS root",
                "n",
                "coalesce(n_near, 0) AS n_near",
                "form_n",
            )
        )
