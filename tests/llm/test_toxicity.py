"""Tests for the toxicity classifier. The insults and the threat in these texts are synthetic test data."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from bourselake.llm import queries, toxicity
from bourselake.llm.class_models import (
    LEAST_EVIDENCE,
    LEAST_RATIO,
    STEM_BYTES,
    ClassModels,
)
from bourselake.llm.kneser_ney import estimate_discounts
from bourselake.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    apply_random_edits,
    make_df,
    keeps_clashes,
    generate_words,
    connect_sample_database,
    with_clashing_columns,
)


def make_labelled_texts(seed, size, markers):
    """Generate texts and labels. Every fifth text is toxic, with about one marker per forty words."""
    rng = random.Random(seed)
    texts = []
    toxic = np.arange(size) % 5 == 0
    for is_toxic in toxic:
        words = generate_words(rng, rng.randint(10, 200))
        for _ in range(is_toxic * (1 + len(words) // 40)):
            words.insert(rng.randrange(len(words)), rng.choice(markers))
        texts.append(" ".join(words))
    return texts, toxic


def accuracy(model, texts, toxic):
    return np.mean((model.scores(pa.array(texts)) >= 0.7) == toxic)


class ReferenceModels:
    """Dictionary-based reference implementation of both n-gram models. The empty token marks text boundaries."""

    def __init__(self, texts, toxic):
        labels_by_level = [defaultdict(list) for _ in range(4)]
        for text, is_toxic in zip(texts, toxic):
            words = ["", "", *text.split(), ""]
            for trigram in zip(words, words[1:], words[2:]):
                labels_by_level[0][trigram].append(float(is_toxic))
        for higher_order, lower_order in zip(labels_by_level, labels_by_level[1:]):
            for ngram, labels in higher_order.items():
                lower_order[self.backed_off(ngram)].append(sum(labels) / len(labels))
        rates, self.levels = defaultdict(lambda: np.ones(2)), []
        for ngram_labels in labels_by_level[:0:-1]:
            toxic_prior = sum(map(sum, ngram_labels.values())) / sum(
                map(len, ngram_labels.values())
            )
            rates = {
                key: self.rate(labels, toxic_prior, rates[self.backed_off(key)])
                for key, labels in ngram_labels.items()
            }
            counts_of_counts = Counter(map(len, ngram_labels.values()))
            discounts, continuations = estimate_discounts(
                [counts_of_counts[count] for count in (1, 2, 3, 4)]
            ), defaultdict(dict)
            for key, labels in ngram_labels.items():
                discount = discounts[min(len(labels), 3) - 1]
                continuations[key[:-1]][key[-1]] = (
                    rates[key] * (len(labels) - discount),
                    discount,
                )
            self.levels.append(
                {
                    context: (weights, *map(sum, zip(*weights.values())))
                    for context, weights in continuations.items()
                }
            )

    @staticmethod
    def backed_off(ngram):
        return ngram[1:] or (ngram[0][:STEM_BYTES],)

    @staticmethod
    def rate(labels, toxic_prior, backoff_rate):
        priors = np.array([1 - toxic_prior, toxic_prior])
        observed = np.array([len(labels) - sum(labels), sum(labels)])
        expected = priors * len(labels)
        g_statistic = 2 * sum(
            count * math.log(count / expected_count)
            for count, expected_count in zip(observed, expected)
            if count > 0
        )
        is_significant = (
            g_statistic >= LEAST_EVIDENCE
            and observed[1] / expected[1] >= LEAST_RATIO * observed[0] / expected[0]
        )
        return (
            (observed + 0.02 * expected + priors) / (1.02 * expected + priors)
            if is_significant
            else backoff_rate
        )

    def smoothed(self, level, context, word, backoff_prob):
        weights, discounted_total, backoff_mass = self.levels[level].get(
            context, ({}, 0, 1)
        )
        return (weights.get(word, [0])[0] + backoff_mass * backoff_prob) / (
            discounted_total + backoff_mass
        )

    def probabilities(self, prev_word, word):
        n_stems, n_words = (len(level[()][0]) for level in self.levels[:2])
        stem_prob = self.smoothed(0, (), word[:STEM_BYTES], 1 / (n_stems + 1))
        return self.smoothed(
            2,
            (prev_word,),
            word,
            self.smoothed(1, (), word, stem_prob * n_stems / n_words),
        )


def test_log_likelihoods_match_reference_models():
    texts, toxic = make_labelled_texts(
        1, 300, ["dolt", "w40 w41", *(f"blockhead{number}" for number in range(3))]
    )
    reference = ReferenceModels(texts, toxic)
    eval_texts = [
        *make_labelled_texts(2, 30, ["dolt", "blockheaded", "w40 w41"])[0],
        "",
    ]
    expected = [
        sum(
            np.log(reference.probabilities(*bigram))
            for bigram in pairwise(["", *text.split(), ""])
        )
        for text in eval_texts
    ]
    actual, _ = ClassModels.fit(pa.array(texts), toxic).log_likelihoods(
        pa.array(eval_texts)
    )
    assert actual.T == pytest.approx(np.array(expected), abs=1e-3)


def test_probabilities_sum_to_one_per_class_when_words_equal_their_stems():
    texts, toxic = make_labelled_texts(1, 100, ["dolt"])
    reference = ReferenceModels(texts, toxic)
    vocabulary = {"", "new", *" ".join(texts).split()}
    for prev_word in ("", "w1", "dolt", "new"):
        assert sum(
            reference.probabilities(prev_word, word) for word in vocabulary
        ) == pytest.approx([1, 1])


@pytest.mark.parametrize(
    "seen, unseen",
    [
        (["dolt", "oaf", "ÂNE"], ["Dolt!", "oaf", "âne"]),
        (["w40 w41"], ["w40 w41"]),
        ([f"blockhead{number}" for number in range(500)], ["blockheaded"]),
    ],
)
def test_learns_toxic_unigrams_bigrams_and_stems(seen, unseen):
    texts, toxic = make_labelled_texts(1, 600, seen)
    assert (
        accuracy(
            fit_toxicity_model(pa.array(texts), toxic, 0.2),
            *make_labelled_texts(2, 400, unseen),
        )
        >= 0.98
    )


def test_toxic_near_duplicates_do_not_make_benign_words_toxic():
    rng, (texts, toxic) = random.Random(3), make_labelled_texts(1, 600, ["dolt"])
    benign_words = [f"{number}flower" for number in range(60)]
    texts += [
        " ".join(["dolt", *apply_random_edits(rng, benign_words, 1)]) for _ in range(60)
    ] * 5
    model = fit_toxicity_model(pa.array(texts), np.append(toxic, [True] * 300), 0.2)
    assert model.scores(pa.array([" ".join(benign_words[::-1])]))[0] < 0.7


@pytest.fixture(scope="module")
def tables(spark):
    texts, toxic = make_labelled_texts(1, 400, ["dolt"])
    docs = [*enumerate(texts), (0, texts[0]), (None, "dolt"), (900, None), (901, "w1")]
    labels = [
        *enumerate(toxic.astype(int).tolist()),
        (0, 0),
        (None, 1),
        (900, 0),
        (901, None),
        (999, 1),
    ]
    return with_clashing_columns(make_df(spark, docs)), spark.createDataFrame(
        labels, "doc_id bigint, toxic bigint"
    )


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, tables, monkeypatch):
    fit_calls, original_fit = [], fit_toxicity_model
    monkeypatch.setattr(
        toxicity,
        "fit_toxicity_model",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    model = train_toxicity_model(*tables, sample_bytes=30_000)
    assert (
        50_000 < sum(len(text or "") for text in fit_calls[0][0].to_pylist()) <= 60_000
    )
    clean_texts = [None, "", "w1 w2", "w1 w2", "w3 " * 800_000]
    docs_df = with_clashing_columns(
        make_df(
            spark,
            [
                (None, text)
                for text in [*clean_texts, "w3 " * 20_000 + "dolt w9 " * 2000]
            ],
        )
    )
    assert all(
        0 <= row.toxicity <= 1
        for row in score_toxicity(
            docs_df.selectExpr("*", "7 AS toxicity"), model
        ).collect()
    )
    retained_rows = drop_toxic(docs_df, model).collect()
    assert sorted((row.text for row in retained_rows), key=str) == sorted(
        clean_texts, key=str
    ) and all(map(keeps_clashes, retained_rows))
    assert drop_toxic(make_df(spark, []), model).collect() == []


@pytest.mark.parametrize("condition", ["false", "toxic = 1"])
def test_drops_nothing_when_training_labels_lack_a_class(tables, condition):
    docs_df, labels_df = tables
    assert (
        drop_toxic(
            docs_df, train_toxicity_model(docs_df, labels_df.where(condition))
        ).count()
        == docs_df.count()
    )


def test_classifies_held_out_sample_documents(spark, sample_dir):
    labels = dict(
        connect_sample_database(sample_dir)
        .sql("SELECT doc_id, toxic FROM labels")
        .fetchall()
    )
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 3 * outcomes.count((1, 0)) and outcomes.count(
        (0, 1)
    ) <= 0.02 * len(outcomes)
