"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), using only built-in DataFrame functions.

Stopwords such as "the" and "is" are common in prose but rare in menus or adverts. Each acts as an anchor and forms a
signature with the chain of content words that follows it. Passages without anchors, such as tables or text in another
language, use some of their own words as fallback anchors. A text's fingerprint is its set of signatures, and texts
are compared by the Jaccard similarity of these sets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.llm.components import connected_components, with_roots
from bourselake.llm.frames import open_corpus_steps, with_group_aggregates
from bourselake.operators.ranking import first_per_group
from bourselake.storage.scratch import StepMaterializer

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = (
    "a",
    "an",
    "the",
    "is",
    "are",
    "was",
    "were",
    "be",
    "been",
    "has",
    "have",
    "had",
    "der",
    "die",
    "das",
    "den",
    "dem",
    "des",
    "ein",
    "eine",
    "ist",
    "sind",
    "hat",
    "le",
    "la",
    "les",
    "un",
    "une",
    "du",
    "est",
    "sont",
    "el",
    "los",
    "las",
    "una",
    "es",
    "fue",
)
# Other stopwords in these languages. Chains skip these as well as the anchors.
SKIPPED_WORDS = (
    "of",
    "and",
    "or",
    "to",
    "in",
    "on",
    "at",
    "by",
    "for",
    "from",
    "with",
    "as",
    "it",
    "that",
    "this",
    "not",
    "und",
    "von",
    "zu",
    "mit",
    "auf",
    "für",
    "im",
    "als",
    "sich",
    "nicht",
    "de",
    "et",
    "en",
    "au",
    "par",
    "pour",
    "dans",
    "sur",
    "avec",
    "que",
    "qui",
    "pas",
    "y",
    "del",
    "al",
    "por",
    "con",
    "para",
    "se",
    "lo",
    "no",
)

# Number of following words that an anchor covers. Fallback anchors are only chosen outside this range.
ANCHOR_REACH = 8

# Candidate pools are compared in blocks of about this many sets, to spread very large pools across many tasks.
SETS_PER_BLOCK = 500


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, no matter how often the lambdas in `body` reference it."""
    return F.transform(F.array(value), body)[0]


def spot_signatures(
    text: Column,
    chain_length: int = 2,
    distance: int = 1,
    anchors: Sequence[str] = ANCHORS,
    skipped_words: Sequence[str] = SKIPPED_WORDS,
) -> Column:
    """Return a text's distinct signatures as a sorted array of 48-bit hashes.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters. A chain takes every `distance`-th
    content word after its anchor and is truncated at the end of the text. A word outside the range of every anchor
    becomes a fallback anchor if neither adjacent word has a smaller hash; its chain does not skip stopwords. As a
    result, signatures cover every part of the text, and changing a word only affects nearby signatures.

    Text with no words has a single signature, the hash of the whole text. Null or empty text has none.
    """
    chain_offsets = [distance * i - 1 for i in range(1, chain_length + 1)]

    def hash_chain(anchor: Column, words: Column, start: Column) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(
                anchor, *(F.get(words, start + offset) for offset in chain_offsets)
            ),
            16,
        )

    def build_anchor_signatures(
        words: Column, content_words: Column, stopword_positions: Column
    ) -> Column:
        # The i-th stopword is preceded by `pos - i` content words, so that is the index of the next content word.
        return F.array_compact(
            F.transform(
                stopword_positions,
                lambda pos, i: F.when(
                    words[pos].isin(*anchors),
                    hash_chain(words[pos], content_words, pos - i),
                ),
            )
        )

    def build_fallback_signatures(words: Column, anchor_positions: Column) -> Column:
        def find_uncovered_positions(
            prev_anchor: Column, next_anchor: Column
        ) -> Column:
            first = F.coalesce(prev_anchor + ANCHOR_REACH + 1, F.lit(0))
            last = F.coalesce(next_anchor, F.size(words)) - 1
            return F.when(first <= last, F.sequence(first, last))

        def is_local_hash_minimum(pos: Column) -> Column:
            neighbours = (
                F.greatest(pos - 1, F.lit(0)),
                F.least(pos + 1, F.size(words) - 1),
            )
            return F.crc32(words[pos]) <= F.least(
                *(F.crc32(words[neighbour]) for neighbour in neighbours)
            )

        gaps = F.zip_with(
            F.array_prepend(anchor_positions, F.lit(None).cast("int")),
            anchor_positions,
            find_uncovered_positions,
        )
        fallback_positions = F.filter(
            F.flatten(F.array_compact(gaps)), is_local_hash_minimum
        )
        return F.transform(
            fallback_positions, lambda pos: hash_chain(words[pos], words, pos + 1)
        )

    def build_signatures(words: Column) -> Column:
        def combine_signatures(stopword_positions: Column) -> Column:
            content_words = F.filter(
                words, lambda word: ~word.isin(*anchors, *skipped_words)
            )
            anchor_positions = F.filter(
                stopword_positions, lambda pos: words[pos].isin(*anchors)
            )
            return F.concat(
                _let(
                    content_words,
                    lambda content: build_anchor_signatures(
                        words, content, stopword_positions
                    ),
                ),
                _let(
                    anchor_positions,
                    lambda positions: build_fallback_signatures(words, positions),
                ),
            )

        nullable_positions = F.transform(
            words, lambda word, pos: F.when(word.isin(*anchors, *skipped_words), pos)
        )
        full_text_signature = F.array_compact(
            F.array(F.when(text != "", F.shiftrightunsigned(F.xxhash64(text), 16)))
        )
        return F.when(
            F.size(words) > 0,
            _let(F.array_compact(nullable_positions), combine_signatures),
        ).otherwise(full_text_signature)

    lowercased = F.lower(F.coalesce(text, F.lit("")))
    all_words = F.regexp_extract_all(
        lowercased, F.lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0
    )
    return F.sort_array(F.array_distinct(_let(all_words, build_signatures)))


def to_fingerprint(signatures: Column) -> Column:
    """Serialize signatures as a string of space-separated hexadecimal numbers."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def jaccard_similarity(
    left: Column, right: Column, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    If the set sizes alone rule out reaching `min_similarity`, the intersection is skipped and the result is null.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    jaccard = _let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return F.when(max_size == 0, 1.0).when(
        min_size / max_size >= min_similarity, jaccard
    )


def _deduplicate_sets(
    docs: DataFrame, steps: StepMaterializer
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc_id` and `set_id`, and the distinct signature sets as `set_id` and `signatures`."""
    with open_corpus_steps(docs, "signing") as signature_steps:
        doc_signatures = docs.select(
            "doc_id", spot_signatures(F.col("text")).alias("signatures")
        )
        digest = F.unhex(F.md5(F.col("signatures").cast("string")))
        # Materialize the generated ids immediately, so recomputation after an executor loss cannot change them.
        doc_signatures = signature_steps.table(
            doc_signatures.withColumns(
                {"digest": digest, "number": F.monotonically_increasing_id()}
            )
        )
        doc_set_ids = with_group_aggregates(
            doc_signatures.drop("signatures"),
            ["digest"],
            F.min("number").alias("set_id"),
        )
        sets = first_per_group(doc_signatures, ["digest"], "number").selectExpr(
            "number AS set_id", "signatures"
        )
        return steps.table(doc_set_ids.select("doc_id", "set_id")), steps.table(sets)


def _build_candidate_pools(
    sets: DataFrame, threshold: Fraction, steps: StepMaterializer
) -> DataFrame:
    """Return `pool` and `set_id` assignments such that any two sets that meet the threshold share a pool.

    Sets are partitioned by the bit length of their size and replicated to the partitions of smaller sets they could
    match. Within a partition, two similar sets must share one of their rarest signatures (prefix filtering). The pool
    id is the smallest `set_id` that has this signature in its prefix.
    """
    min_overlap = f"(size * {threshold.numerator}L + {threshold.denominator - 1}) DIV {threshold.denominator}"
    postings = sets.selectExpr(
        "set_id", "size(signatures) AS size", "explode(signatures) AS signature"
    )
    signature_counts = steps.table(
        postings.groupBy("signature")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    shared_signatures = (
        postings.join(signature_counts, "signature")
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "signature")))[
                "signature"
            ].alias("shared")
        )
        .where(f"size(shared) >= {min_overlap}")
    )
    prefix_postings = steps.table(
        shared_signatures.selectExpr(
            "set_id",
            f"explode(sequence(length(bin({min_overlap})), length(bin(size)))) AS length_partition",
            f"explode(slice(shared, 1, int(size(shared) - {min_overlap} + 1))) AS signature",
        )
    )
    assignments = with_group_aggregates(
        prefix_postings,
        ["length_partition", "signature"],
        F.min("set_id").alias("pool"),
    )
    return steps.table(
        assignments.where("set_id <> pool").select("pool", "set_id").distinct()
    )


def _find_residual_links(
    members: DataFrame,
    sets: DataFrame,
    threshold: float,
    block_sets: int,
    steps: StepMaterializer,
) -> DataFrame:
    """Return the pairs of component roots that are linked by a set outside its pool's largest component.

    Each pool is split into tiles that pair a block of these residual sets with a block of all the pool's sets. The
    similarity check is part of the join condition, so tiles only emit matching pairs.
    """
    tile_layouts = steps.table(
        members.groupBy("pool", "root")
        .count()
        .groupBy("pool")
        .agg(
            F.max(F.struct("count", "root")).alias("largest"),
            F.sum("count").alias("n_sets"),
        )
        .where("n_sets > largest.count")
        .selectExpr(
            "pool",
            "largest.root AS largest",
            f"ceil((n_sets - largest.count) / {block_sets}) AS n_rows",
            f"ceil(n_sets / {block_sets}) AS n_columns",
        )
    )
    member_signatures = steps.table(members.join(tile_layouts, "pool")).join(
        sets, "set_id"
    )
    residual_sets = member_signatures.where("root <> largest").selectExpr(
        "pool",
        "pmod(hash(set_id), n_rows) AS row",
        "explode(sequence(0, n_columns - 1)) AS column",
        "root AS stray_root",
        "signatures AS stray_signatures",
    )
    candidate_sets = member_signatures.selectExpr(
        "pool",
        "explode(sequence(0, n_rows - 1)) AS row",
        "pmod(hash(set_id), n_columns) AS column",
        "root",
        "signatures",
        "root = largest AS settled",
    )
    is_similar = (
        jaccard_similarity(F.col("stray_signatures"), F.col("signatures"), threshold)
        >= threshold
    )
    matches = residual_sets.join(candidate_sets, ["pool", "row", "column"]).where(
        F.expr("settled OR stray_root < root") & is_similar
    )
    return matches.select("stray_root", "root")


def group_by_fingerprint(
    docs: DataFrame, threshold: float = 0.8, block_sets: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return `doc_id` and `group_id`, the smallest id reachable via fingerprint similarities of at least `threshold`.

    Each signature set is first compared with its pool's representative, which connects a cluster of near-duplicates in
    linear time. Only the sets left outside a pool's largest component are then compared with its other components,
    in blocks of about `block_sets`. The block size does not affect the result.

    Each row is grouped by its own text, regardless of its id. Null and empty texts form one group, and a group whose
    ids are all null has a null `group_id`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    with open_corpus_steps(docs, "fingerprints") as steps:
        doc_set_ids, sets = _deduplicate_sets(docs, steps)
        pools = _build_candidate_pools(
            sets, Fraction(threshold).limit_denominator(10**6), steps
        )
        representatives = sets.selectExpr(
            "set_id AS pool", "signatures AS pool_signatures"
        )
        is_similar = (
            jaccard_similarity(F.col("signatures"), F.col("pool_signatures"), threshold)
            >= threshold
        )
        links = (
            pools.join(sets, "set_id")
            .join(representatives, "pool")
            .where(is_similar)
            .select("pool", "set_id")
        )
        components = connected_components(links, steps)
        members = steps.table(with_roots(pools, "set_id", components))
        residual_links = _find_residual_links(
            members, sets, threshold, block_sets, steps
        )
        components = connected_components(components.union(residual_links), steps)
        doc_roots = with_roots(doc_set_ids, "set_id", components)
        grouped = with_group_aggregates(
            doc_roots, ["root"], F.min("doc_id").alias("group_id")
        )
        return steps.result(grouped.select("doc_id", "group_id"))
