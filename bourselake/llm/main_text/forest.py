"""Vectorized feature extraction and main-text node selection for a batch of DOM trees."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np

from bourselake.llm.arrays import group_indices, sizes_to_offsets
from bourselake.llm.main_text.dom import Page

# HTML tags grouped by their role on a page. Unlisted tags are treated as inline elements.
TAG_GROUPS = {
    "article": "article",
    "main": "main",
    "chrome": "nav aside footer dialog menu search",
    "header": "header",
    "form": "form fieldset",
    "control": "button label",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "code": "pre code",
    "loose": "#text",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th",
    "inset": "blockquote figure figcaption caption details summary",
    "section": "section",
    "division": "#root div center hgroup address legend",
}
# Keywords in classes, ids and roles, by category. The last category is ambiguous: its keywords can also be the
# topics of article sections.
ATTRIBUTE_WORDS = {
    "named_content": "article content main post entry story body text prose blog",
    "named_chrome": """nav navbar menu breadcrumb breadcrumbs pagination pager toolbar topbar sidebar aside widget
        widgets complementary footer contentinfo""",
    "named_header": "header head masthead top banner logo",
    "named_intruder": """ad ads adv advert adverts advertisement adsbygoogle sponsor sponsored promo cookie consent gdpr
        popup modal overlay newsletter subscribe signup paywall""",
    "named_comment": "comment comments commentlist reply replies respond disqus",
    "named_doubtful": """navigation side rail foot copyright legal search login advertising promotion cookies notice
        alert share sharing social related recommended trending popular responses discussion feedback""",
}
_BOILERPLATE_FLAGS = (
    "named_chrome",
    "named_intruder",
    "named_comment",
    "named_doubtful",
    "form",
)

_TAG_GROUP_INDEX = {
    tag: index for index, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}
_WORD_BITS = {
    word: 1 << bit
    for bit, words in enumerate(ATTRIBUTE_WORDS.values())
    for word in words.split()
}
_NAME_ATTRIBUTES = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.I,
)
_ID_ATTRIBUTE = re.compile(r"""(?:^|\s)id\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I)
# Names such as "has-sidebar" or "tag-popular" describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(r"\b(?:has|with|without|no|category|tag|topic)[-_][\w-]*", re.I)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\s*=\s*["']?true""", re.I
)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'|=""")


def _name_bits(attributes: str) -> int:
    words = _NAME_WORD.findall(
        _QUALIFIER.sub("", " ".join(_NAME_ATTRIBUTES.findall(attributes)))
    )
    return sum({_WORD_BITS.get(word.lower(), 0) for word in words})


def _attribute_bits(attributes: str) -> int:
    """Return a bitmask: one bit per `ATTRIBUTE_WORDS` category, one if hidden, and one if the id adds a category."""
    is_hidden = (
        bool(_HIDDEN_STYLE.search(attributes))
        or "hidden" in _QUOTED.sub(" ", attributes).lower().split()
    )
    category_bits = _name_bits(attributes)
    return category_bits | (
        is_hidden + 2 * (category_bits != _name_bits(_ID_ATTRIBUTE.sub("", attributes)))
    ) << len(ATTRIBUTE_WORDS)


class DomForest:
    """The DOM trees of a batch of pages, concatenated into flat arrays. Each root is its own parent."""

    def __init__(self, pages: Sequence[Page]):
        self.pages = pages
        sizes = np.array([len(page.tags) for page in pages])
        self.offsets = sizes_to_offsets(sizes)
        self.roots = self.offsets[group_indices(sizes)]
        self.parents, self.depths = self._column("parents") + self.roots, self._column(
            "depths"
        )
        self._levels = np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )[1:]

    def _values(self, name: str) -> list:
        return list(chain.from_iterable(getattr(page, name) for page in self.pages))

    def _column(self, name: str) -> np.ndarray:
        return np.array(self._values(name), np.int64)

    def over_subtree(self, *columns: np.ndarray) -> np.ndarray:
        """Sum each column over every node and its descendants."""
        sums = np.column_stack(columns).astype(float)
        for level in reversed(self._levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums.T

    def _over_ancestors(self, *columns: np.ndarray) -> np.ndarray:
        """Take each column's maximum over every node and its ancestors."""
        maxima = np.column_stack(columns).astype(float)
        for level in self._levels:
            maxima[level] = np.maximum(maxima[level], maxima[self.parents[level]])
        return maxima.T

    def _innermost(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to its root."""
        return self._over_ancestors(np.where(mask, np.arange(len(mask)), self.roots))[
            0
        ].astype(np.int64)

    def _over_children(self, column: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents, column * (self.depths > 0), len(self.parents))

    def _share_of_best(self, column: np.ndarray) -> np.ndarray:
        return column / np.repeat(
            np.maximum.reduceat(column, self.offsets[:-1]), np.diff(self.offsets)
        ).clip(1)

    def _own_marks(self) -> dict[str, np.ndarray]:
        """Return a boolean node mask for each tag group and attribute category."""
        groups = np.array(
            [_TAG_GROUP_INDEX.get(tag, len(TAG_GROUPS)) for tag in self._values("tags")]
        )
        attributes = self._values("attributes")
        bits_by_attributes = {text: _attribute_bits(text) for text in set(attributes)}
        bits = np.array([bits_by_attributes[text] for text in attributes])
        tag_masks = {
            name: groups == index for index, name in enumerate([*TAG_GROUPS, "inline"])
        }
        return tag_masks | {
            name: bits >> bit & 1 == 1
            for bit, name in enumerate([*ATTRIBUTE_WORDS, "hidden", "by_id"])
        }

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per feature and one column per node."""
        parents = self.parents
        roots = self.roots
        flags = self._own_marks()
        ones = np.ones(len(self.roots))
        char_counts = self._column("characters")
        cues = self._column("cues")

        text_len, link_len, n_controls, n_cues, n_nodes = self.over_subtree(
            char_counts,
            self._column("link_characters"),
            self._column("controls"),
            cues,
            ones,
        )
        n_paragraphs, n_titles, n_headings, n_landmarks, n_named_content = (
            self.over_subtree(
                flags["paragraph"],
                flags["title"],
                flags["heading"],
                flags["article"] | flags["main"],
                flags["named_content"],
            )
        )
        link_density = link_len / text_len.clip(1)
        page_share = (text_len - link_len) / (text_len - link_len)[roots].clip(1)
        text_nodes = np.flatnonzero(char_counts)
        starts_with_cue = np.append(cues[text_nodes], 0)[
            np.searchsorted(text_nodes, np.arange(len(roots)))
        ]
        subtree_features = [
            text_len,
            text_len / n_nodes,
            link_density,
            page_share,
            n_cues / n_nodes,
            starts_with_cue,
            n_paragraphs,
            n_titles,
            n_headings,
            n_landmarks,
            n_named_content,
            n_controls,
        ]

        # Suspected boilerplate (a keyword match or a form) may wrap the whole page or start an article section. Each
        # node therefore gets the features of its nearest suspect ancestor, and whether an article starts between them.
        in_chrome, in_code, in_hidden = self._over_ancestors(
            flags["chrome"] | flags["control"], flags["code"], flags["hidden"]
        )
        is_suspect = np.any([flags[name] for name in _BOILERPLATE_FLAGS], axis=0) & (
            in_code == 0
        )
        is_article_root = (
            (flags["article"] | flags["main"] | flags["named_content"])
            & (n_titles + n_headings > 0)
            & ~is_suspect
        )
        nearest_suspect = self._innermost(is_suspect)
        article_root = self._innermost(is_article_root)
        in_suspect = is_suspect[nearest_suspect] & (nearest_suspect > article_root)
        is_topic = (
            flags["named_doubtful"] & (self._over_children(flags["heading"]) > 0)
            | flags["heading"] & flags["by_id"]
        )
        suspect_features = (
            *(flags[name] for name in (*_BOILERPLATE_FLAGS, "by_id", "section")),
            is_topic,
            page_share,
            link_density,
            n_titles,
            n_landmarks,
            n_controls,
            self._over_children(text_len * flags["paragraph"]) / text_len.clip(1),
        )
        in_article, in_main, in_content, in_ad_or_comment = self._over_ancestors(
            flags["article"],
            flags["main"],
            flags["named_content"],
            is_suspect
            & (flags["named_comment"] | flags["named_intruder"])
            & ~is_topic
            & (n_titles == 0),
        )
        is_exempt = is_topic & flags["by_id"] | (n_titles > 0)
        is_boilerplate = (
            in_chrome + in_hidden + in_ad_or_comment > 0
        ) | in_suspect & ~is_exempt[nearest_suspect]
        ancestor_features = [
            in_chrome,
            in_code,
            in_suspect,
            is_boilerplate,
            self.depths,
            *(
                in_container * ~is_boilerplate
                for in_container in (
                    in_article,
                    in_main,
                    in_content,
                    is_article_root[article_root],
                )
            ),
            *(
                feature[nearest_suspect] * is_suspect[nearest_suspect]
                for feature in suspect_features
            ),
            *self._over_ancestors(
                flags["header"] | flags["named_header"],
                link_density * (n_nodes > 2),
                starts_with_cue * (n_titles + n_landmarks == 0) * (page_share < 0.9),
            ),
        ]

        prose_len = self._over_children(
            (text_len - link_len)
            * (flags["paragraph"] | flags["code"] | flags["loose"])
            * ~is_boilerplate
        )
        prose_share = self._share_of_best(prose_len)
        n_child_titles = self._over_children(flags["title"])
        contains_longest_prose = self.over_subtree(prose_share == 1)[0]
        prose_features = [
            prose_share,
            contains_longest_prose,
            contains_longest_prose[article_root] * is_article_root[article_root],
            *self._over_ancestors(
                prose_share,
                n_child_titles * (prose_len > 0),
                n_child_titles * page_share,
            ),
        ]

        n_siblings = self._over_children(ones)[parents].clip(1)
        sibling_features = [
            n_siblings,
            text_len / text_len[parents].clip(1),
            self._over_children(flags["paragraph"])[parents] / n_siblings,
            *(
                column[parents]
                for column in (
                    link_density,
                    page_share,
                    prose_share,
                    n_child_titles,
                    n_titles,
                )
            ),
        ]

        cumulative_titles = np.cumsum(flags["title"])
        page_features = [
            (np.arange(len(roots)) - roots) / n_nodes[roots],
            cumulative_titles - cumulative_titles[roots],
            *(column[roots] for column in (n_titles, n_landmarks, n_named_content)),
        ]
        return np.array(
            [
                *flags.values(),
                *subtree_features,
                *ancestor_features,
                *prose_features,
                *sibling_features,
                *page_features,
            ],
            np.float32,
        )

    def decode(self, log_odds: np.ndarray) -> list[list[bool]]:
        """Return the most likely keep mask for each page, such that no kept node has a dropped ancestor.

        A bottom-up pass computes the maximum gain from keeping each node. A top-down pass then keeps a node if its
        parent is kept and its gain is positive. High-confidence paragraphs therefore retain an ambiguous wrapper,
        while a high-confidence ad is dropped along with its descendants.
        """
        gains = log_odds.astype(float)
        for level in reversed(self._levels):
            np.add.at(gains, self.parents[level], gains[level].clip(0))
        keep_mask = gains > 0
        for level in self._levels:
            keep_mask[level] &= keep_mask[self.parents[level]]
        return [
            page_mask.tolist() for page_mask in np.split(keep_mask, self.offsets[1:-1])
        ]
