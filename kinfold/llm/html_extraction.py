"""Main-text extraction from HTML: boosted trees score every DOM node, and a decoder selects a consistent subtree."""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, xxhash64

from kinfold.llm.boosting import BoostedTrees
from kinfold.llm.columns import (
    append_struct_fields,
    record,
    make_text_udf,
    sanitize_text,
)
from kinfold.llm.dom import TEXT, DomForest
from kinfold.llm.dom_features import TreeAggregator, extract_node_features
from kinfold.llm.layouts import generate_synthetic_pages
from kinfold.llm.ragged import matrix_to_list_array

NUM_SYNTHETIC_PAGES = 800
# Matches decimal character references too long to be valid. Python's int() raises on thousands of digits.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


def train_extractor(
    pages: DataFrame, *, html_col: str = "html", max_nodes: int = 60_000
) -> BoostedTrees:
    """Train an extractor on pages that label main text with `data-main-text="yes"` and nested boilerplate with `"no"`.

    A node is a positive example if its subtree contains any main text. The model is fitted on at most `max_nodes`
    nodes, sampled by hash. Raises `ValueError` if `pages` is empty.
    """

    def extract_labeled_nodes(html: pa.Array) -> pa.Array:
        forest, tree = _parse_pages(html)
        (main_text_counts,) = tree.subtree_sums(
            np.array(forest.label) & (np.array(forest.group) == TEXT)
        )
        features = matrix_to_list_array(extract_node_features(forest, tree))
        nodes = pa.StructArray.from_arrays(
            [features, main_text_counts > 0], ["features", "label"]
        )
        return pa.ListArray.from_arrays([*forest.roots, tree.size], nodes)

    nodes = make_text_udf(
        extract_labeled_nodes, "ARRAY<STRUCT<features ARRAY<FLOAT>, label BOOLEAN>>"
    )(sanitize_text(html_col))
    sample = (
        pages.select(inline(nodes))
        .orderBy(xxhash64("features", "label"))
        .limit(max_nodes)
        .toArrow()
    )
    if not len(sample):
        raise ValueError("there are no pages to learn from")
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    return BoostedTrees.fit(features, sample["label"].to_numpy())


def train_default_extractor(spark: SparkSession) -> BoostedTrees:
    """Train an extractor on synthetic pages with common layouts."""
    return train_extractor(generate_synthetic_pages(spark, NUM_SYNTHETIC_PAGES))


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, *, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with the article, excluding menus, headers, footers, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined
    with newlines in document order. `<br>` ends a block. Null, empty and boilerplate-only pages produce an empty
    string, and malformed markup is parsed on a best-effort basis. Does not shuffle.
    """

    def extract_text(html: pa.Array) -> pa.Array:
        forest, tree = _parse_pages(html)
        is_text = np.array(forest.group) == TEXT
        is_selected = decode_subtree(
            tree, model.log_odds(extract_node_features(forest, tree)), is_text
        )
        # Keep whitespace between inline elements regardless of the prediction, since it separates their words.
        is_whitespace = np.array(
            ["".join(fragments).isspace() for fragments in forest.text]
        )
        return pa.array(
            _render_text(
                forest, tree, np.flatnonzero(is_selected & is_text | is_whitespace)
            ),
            pa.string(),
        )

    return append_struct_fields(
        pages,
        record(text=make_text_udf(extract_text, "STRING")(sanitize_text(html_col))),
    )


def decode_subtree(
    tree: TreeAggregator, log_odds: np.ndarray, is_text: np.ndarray
) -> np.ndarray:
    """Return the most likely node mask in which selected nodes have a selected parent and selected elements a selected child."""
    gain = log_odds.copy()
    best_child_gain = np.where(is_text, 0, -np.inf)
    for level in reversed(tree.levels):
        # An element must include its best child even if no child has a positive gain.
        gain[level] += np.minimum(best_child_gain[level], 0)
        np.add.at(gain, tree.parent[level], np.maximum(gain[level], 0))
        np.maximum.at(best_child_gain, tree.parent[level], gain[level])
    is_selected = np.zeros(tree.size, bool)
    is_selected[tree.roots] = (
        gain[tree.roots] + np.minimum(best_child_gain[tree.roots], 0) > 0
    )
    for level in tree.levels:
        parents = tree.parent[level]
        best_children = level[gain[level] == best_child_gain[parents]]
        is_selected[level] = gain[level] > 0
        is_selected[
            best_children[np.unique(tree.parent[best_children], return_index=True)[1]]
        ] = True
        is_selected[level] &= is_selected[parents]
    return is_selected


def _parse_pages(html: pa.Array) -> tuple[DomForest, TreeAggregator]:
    forest = DomForest(
        [
            OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", page)
            for page in html.to_pylist()
        ]
    )
    return forest, TreeAggregator(forest)


def _render_text(
    forest: DomForest, tree: TreeAggregator, text_nodes: np.ndarray
) -> list[str]:
    """Join the given text nodes into one string per page."""
    lines_by_root = {root: [] for root in forest.roots}
    roots = tree.root.tolist()
    for (root, _), block in groupby(
        text_nodes.tolist(), lambda node: (roots[node], forest.block[node])
    ):
        lines_by_root[root].append(
            " ".join(
                "".join(
                    fragment for node in block for fragment in forest.text[node]
                ).split()
            )
        )
    return ["\n".join(filter(None, lines)) for lines in lines_by_root.values()]
