"""Pipeline that converts raw documents into token IDs for training.

Each stage takes the session, the previous stage's output and the corpus table directory. All but the last
return the `documents` schema; extra columns are dropped, and empty input produces empty output. Text is never
truncated. Null and duplicate handling is documented by each stage's operator.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.llm.jaccard_join import deduplicate_by_jaccard
from bourselake.llm.mixing import mix_sources, with_block_order
from bourselake.llm.queries import default_piece_model
from bourselake.llm.sentence_pieces import encode_pieces
from bourselake.llm.substring_dedup import remove_repeated_passages
from bourselake.llm.tables import read_corpus_table, repartition_if_small
from bourselake.llm.toxicity import drop_toxic, train_toxicity_model
from bourselake.storage.scratch import job_steps, materialize, releasing_shuffles

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# With a fixed block count per source, a sampled row's position in the permutation depends only on the row and epoch.
MIXING_BLOCKS = 1 << 16


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled corpus. Without labels, all rows are kept."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(
        repartition_if_small(docs.select(*COLUMNS)),
        train_toxicity_model(training_docs, labels),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents using a Jaccard similarity threshold of 0.8 on 5-word shingles.

    Keeps the lowest ID in each connected component, and all rows with no words.
    """
    return deduplicate_by_jaccard(docs.select(*COLUMNS), width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of 20-word passages. Drop documents that lose all their words, but keep those that had none."""
    deduped_df = remove_repeated_passages(docs, min_words=20).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduped_df.withColumn(
        "n_chars", F.expr("if(n_removed = 0, n_chars, length(text))")
    ).select(*COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Balance sources to equal word counts by downsampling large sources and upsampling small ones.

    Sources with no words are dropped.
    """
    return mix_sources(docs, n_blocks=MIXING_BLOCKS).rows.select(*COLUMNS)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs; null or empty text produces no tokens.

    Each copy of a row gets its own epoch. Sorting by `epoch` and `block_order` restores the mixing stage's sample order.
    """
    epochs_df = (
        docs.groupBy(*COLUMNS)
        .count()
        .selectExpr(*COLUMNS, "explode(sequence(0L, count - 1)) AS epoch")
    )
    return encode_pieces(
        with_block_order(epochs_df, MIXING_BLOCKS), default_piece_model()
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized in the shared scratch folder and deleted once the next stage's is written.
    """
    docs, (*intermediate_stages, (_, last_stage)) = (
        read_corpus_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with releasing_shuffles(spark), ExitStack() as input_stack:
        for _, stage in intermediate_stages:
            with ExitStack() as output_stack:
                docs = output_stack.enter_context(job_steps(spark, "stage")).table(
                    stage(spark, docs, sf_dir)
                )
                input_stack.close()
                input_stack.push(output_stack.pop_all())
        return materialize(last_stage(spark, docs, sf_dir))
