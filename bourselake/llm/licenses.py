"""Detect the licenses declared in texts from notice phrases and SPDX identifier tags.

One Aho-Corasick automaton finds all phrases and tags in a single pass over each text. The expression after a tag,
such as `MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)`, is converted to postfix with the shunting-yard
algorithm and then evaluated to its effective license category.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import takewhile

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourselake.llm.frames import with_computed_columns
from bourselake.llm.words import ALPHANUMERIC, WordBatch

# License categories and their labels, ordered from least to most restrictive.
LICENSE_CATEGORIES = {
    "public-domain": ("cc0", "unlicense", "public-domain"),
    "permissive": ("mit", "apache", "bsd", "isc", "zlib", "cc-by"),
    "weak-copyleft": ("lgpl", "mpl", "epl"),
    "copyleft": ("gpl", "agpl", "gfdl", "cc-by-sa"),
    "restricted": ("cc-by-nc", "cc-by-nd", "all-rights-reserved"),
    "unknown": ("unknown",),
}

# Maps license notice phrases to license labels.
NOTICE_PHRASES = {
    "gnu general public license": "gpl",
    "gnu gpl": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache license": "apache",
    "apache software license": "apache",
    "mit license": "mit",
    "permission is hereby granted, free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by": "cc-by",
    "cc by-sa": "cc-by-sa",
    "cc by-nc": "cc-by-nc",
    "cc by-nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution-sharealike": "cc-by-sa",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "cc0 1.0": "cc0",
    "free and unencumbered software": "unlicense",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
SPDX_TAG = "SPDX-License-Identifier"

# Confidence that a text declares a license, given a single phrase or tag match.
NOTICE_CONFIDENCE, TAG_CONFIDENCE = 0.8, 0.99

_STRICTNESS = {
    label: rank
    for rank, labels in enumerate(LICENSE_CATEGORIES.values())
    for label in labels
}
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN = re.compile(rb"[ \t:]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_SCAN_SCHEMA = """n_words bigint, findings array<struct<word: bigint, phrase: string, labels: array<string>>>,
              licenses array<string>, license_terms string, license_score double"""


def _tokenize_expression(text: bytes, position: int) -> Iterator[str]:
    """Yield the tokens of the SPDX expression at `position`, stopping at the end of the line or at trailing text."""
    after_operand = False
    while match := _TOKEN.match(text, position):
        token, position = match[1].decode(), match.end()
        is_operator = token.upper() in _PRECEDENCE
        if after_operand and not is_operator and token != ")":
            return
        after_operand = not is_operator and token != "("
        yield token.upper() if is_operator else token.rstrip(".:-")


def to_postfix(tokens: list[str]) -> list[str] | None:
    """Convert an infix expression to postfix with the shunting-yard algorithm; return `None` if it is malformed."""
    output, operators, expects_operand = [], [], True
    for token in tokens:
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            return None
        if token == "(":
            operators.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while (
                operators
                and operators[-1] != "("
                and _PRECEDENCE[operators[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operators.pop())
            if token != ")":
                operators.append(token)
                expects_operand = True
            elif operators:
                operators.pop()
            else:
                return None
    return None if expects_operand or "(" in operators else output + operators[::-1]


def get_license_label(identifier: str) -> str:
    """Return the longest label that is a prefix of an SPDX identifier, e.g. `gpl` for `GPL-3.0-or-later`."""
    normalized = identifier.lower().rstrip("+") + "-"
    return max(
        (label for label in _STRICTNESS if normalized.startswith(f"{label}-")),
        key=len,
        default="unknown",
    )


def evaluate_strictness(postfix: list[str]) -> int:
    """Evaluate a postfix expression to the index of its category in `LICENSE_CATEGORIES`.

    OR takes the less restrictive operand since the user can choose, AND takes the more restrictive since both apply,
    and a WITH exception downgrades copyleft to weak copyleft.
    """
    stack = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(_STRICTNESS[get_license_label(token)])
            continue
        right, left = stack.pop(), stack.pop()
        if token == "WITH":
            stack.append(_STRICTNESS["lgpl"] if left == _STRICTNESS["gpl"] else left)
        else:
            stack.append(min(left, right) if token == "OR" else max(left, right))
    return stack[0]


def _parse_spdx_tag(text: bytes, position: int) -> tuple[str, list[str], int, float]:
    """Parse the expression after an SPDX tag and return its text, labels, strictness and confidence."""
    tokens = list(
        takewhile(
            lambda token: not token.lower().startswith(SPDX_TAG.lower()),
            _tokenize_expression(text, position),
        )
    )
    postfix = to_postfix(tokens)
    if postfix is None:
        return " ".join(tokens), ["unknown"], _STRICTNESS["unknown"], NOTICE_CONFIDENCE
    names = [
        token
        for token, next_token in zip(postfix, [*postfix[1:], ""])
        if token not in _PRECEDENCE and next_token != "WITH"
    ]
    return (
        " ".join(tokens),
        sorted({get_license_label(name) for name in names}),
        evaluate_strictness(postfix),
        TAG_CONFIDENCE,
    )


def _build_automaton(phrases: Mapping[str, str]) -> ahocorasick.Automaton:
    """Build an automaton of patterns whose words are joined and padded by single spaces. The SPDX tag has no label."""
    automaton = ahocorasick.Automaton()
    for phrase, label in {**phrases, SPDX_TAG: None}.items():
        words = phrase.encode().translate(ALPHANUMERIC).split()
        automaton.add_word(
            b" ".join([b"", *words, b""]).decode("latin-1"), (phrase, label, len(words))
        )
    automaton.make_automaton()
    return automaton


def _scan(
    words: WordBatch, text_index: int, automaton: ahocorasick.Automaton
) -> tuple[list, list[str], str | None, float]:
    text_start = words.text_starts[text_index]
    normalized = b" ".join(
        [b"", *words.data[text_start : words.text_starts[text_index + 1]].split(), b""]
    ).decode("latin-1")
    findings = []
    labels = set()
    strictness = -1
    false_positive_prob = 1.0
    words_seen, scan_offset = 0, 1
    for end, (phrase, label, phrase_length) in automaton.iter(normalized):
        words_seen += normalized.count(" ", scan_offset, end + 1)
        scan_offset = end + 1
        if label is None:
            tag_end = words.ends[words.bounds[text_index] + words_seen - 1] - text_start
            phrase, match_labels, match_strictness, confidence = _parse_spdx_tag(
                words.texts[text_index], tag_end
            )
        else:
            match_labels = [label]
            match_strictness = _STRICTNESS.get(label, _STRICTNESS["unknown"])
            confidence = NOTICE_CONFIDENCE
        findings.append(
            {
                "word": words_seen - phrase_length,
                "phrase": phrase,
                "labels": match_labels,
            }
        )
        labels.update(match_labels)
        strictness = max(strictness, match_strictness)
        false_positive_prob = false_positive_prob * (1 - confidence)
    return (
        findings,
        sorted(labels),
        list(LICENSE_CATEGORIES)[strictness] if findings else None,
        1 - false_positive_prob,
    )


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Add columns describing the licenses declared in each row's `text`. Does not shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The new columns are:

    - `n_words`: the word count;
    - `findings`: one entry per phrase or tag match, including overlapping ones, with its zero-based starting `word`,
      the `phrase` or the tag's expression, and its `labels`; a malformed expression is labeled `unknown`;
    - `licenses`: the sorted distinct labels;
    - `license_terms`: the most restrictive of the findings' categories in `LICENSE_CATEGORIES`;
    - `license_score`: the confidence, from 0 to 1, that the text declares a license.

    A text without findings, such as a null or empty one, gets empty lists, null `license_terms` and a score of 0.
    Rows are processed independently and are not deduplicated.
    """
    automaton = _build_automaton(phrases)

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        words = WordBatch(chunk["text"], ALPHANUMERIC)
        columns = zip(
            *(_scan(words, text_index, automaton) for text_index in range(len(chunk)))
        )
        return {
            "n_words": words.counts,
            **dict(
                zip(("findings", "licenses", "license_terms", "license_score"), columns)
            ),
        }

    return with_computed_columns(
        docs, {"text": F.col("text")}, scan_chunk, _SCAN_SCHEMA
    )
