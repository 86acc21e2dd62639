"""Language-independent DOM node features for the main-text extraction model."""

import numpy as np

from kinfold.llm.dom import TAG_GROUPS, TEXT, TOKEN_GROUPS, DomForest

BOILERPLATE_TAGS = ("nav", "header", "footer", "aside", "form")
# An element with a boilerplate marker and more than this fraction of the page's text is just a layout wrapper,
# e.g. <body class="has-sidebar">.
WRAPPER_RATIO = 0.9


class TreeAggregator:
    """Bottom-up and top-down aggregations over a forest, vectorized across all pages one level at a time."""

    def __init__(self, forest: DomForest):
        self.depth = np.array(forest.depth)
        self.size = len(self.depth)
        self.roots = np.array(forest.roots)
        self.root = np.repeat(self.roots, np.diff(self.roots, append=self.size))
        self.parent = np.maximum(np.array(forest.parent), self.root)
        depth_order = np.argsort(self.depth, kind="stable")
        self.levels = np.split(
            depth_order, np.flatnonzero(np.diff(self.depth[depth_order])) + 1
        )[1:]

    def subtree_sums(self, *columns: np.ndarray) -> np.ndarray:
        sums = np.column_stack(columns).astype(np.float64)
        for level in reversed(self.levels):
            parents, group_starts = np.unique(self.parent[level], return_index=True)
            sums[parents] += np.add.reduceat(sums[level], group_starts)
        return sums.T

    def path_sums(self, *columns: np.ndarray) -> np.ndarray:
        """Sum each column over every node and its ancestors."""
        sums = np.column_stack(columns).astype(np.float64)
        for level in self.levels:
            sums[level] += sums[self.parent[level]]
        return sums.T

    def child_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.depth > 0), self.size)

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of `values` within each page, in document order."""
        sums = np.cumsum(values) - values
        return sums - sums[self.root]

    def is_page_best(self, values: np.ndarray) -> np.ndarray:
        page_max = np.zeros(self.size)
        page_max[self.roots] = np.maximum.reduceat(values, self.roots)
        return (values == page_max[self.root]) & (values > 0)


def extract_node_features(forest: DomForest, tree: TreeAggregator) -> np.ndarray:
    """Return one feature row per node: path tags and tokens, subtree densities, position and sibling statistics."""
    group = np.array(forest.group)
    tokens = np.array(forest.tokens)
    parent = tree.parent
    root = tree.root
    is_text = group == TEXT
    element = np.where(is_text, parent, np.arange(tree.size))
    is_tag = {
        name: group == group_id for group_id, name in enumerate([*TAG_GROUPS, "inline"])
    }
    has_token = {name: tokens >> bit & 1 == 1 for bit, name in enumerate(TOKEN_GROUPS)}
    own_chars = np.array(
        [
            len("".join(fragments).strip()) if fragments else 0
            for fragments in forest.text
        ]
    )
    own_link_chars = np.minimum(forest.linked, own_chars)

    own_tags = ~is_text + np.array(forest.inline_tags)
    chars, link_chars, n_tags, n_text_nodes, n_headlines, n_articles = (
        tree.subtree_sums(
            own_chars,
            own_link_chars,
            own_tags,
            is_text,
            is_tag["headline"],
            is_tag["article"] | is_tag["main"],
        )
    )
    marker_masks = [is_tag[name] for name in BOILERPLATE_TAGS] + [
        has_token[name] for name in has_token if name != "content"
    ]
    has_marker = np.any(marker_masks, axis=0)
    has_main_content = (
        (n_headlines > 0) & (_safe_ratio(chars, chars[root]) > 0.5) & ~is_tag["header"]
    )
    is_wrapper = (
        (_safe_ratio(chars, chars[root]) > WRAPPER_RATIO)
        & (n_headlines == n_headlines[root])
        & (n_articles == n_articles[root])
    )
    is_boilerplate = has_marker & ~is_wrapper & ~has_main_content
    boilerplate_depth, *marker_depths = tree.path_sums(
        is_boilerplate, *(mask & is_boilerplate for mask in marker_masks)
    )

    own_prose_chars = (own_chars - own_link_chars) * (boilerplate_depth == 0)
    (prose_chars,) = tree.subtree_sums(own_prose_chars)
    # Attribute text to its paragraph's parent so that the article body scores higher than its wrappers.
    direct_prose_chars = tree.child_sums(own_prose_chars)
    content_score = (
        tree.child_sums(direct_prose_chars)
        + direct_prose_chars * (tree.child_sums(is_text) > 1) * 1.01
    )
    is_top_candidate = tree.is_page_best(content_score)
    (n_top_candidates,) = tree.subtree_sums(is_top_candidate)
    is_semantic = (is_tag["article"] | is_tag["main"]) & (boilerplate_depth == 0)
    (n_semantic,) = tree.subtree_sums(is_semantic)
    path_features = tree.path_sums(
        is_top_candidate,
        is_semantic,
        is_tag["article"],
        is_tag["article"] & (n_top_candidates > 0),
        is_tag["article"] & (n_headlines > 0),
        is_tag["main"],
        has_token["content"],
        has_token["content"] & (n_headlines > 0) & (n_top_candidates > 0),
        tree.is_page_best(
            tree.depth * ((n_headlines > 0) & (n_top_candidates > 0)).astype(float)
        ),
        *(
            is_tag[name]
            for name in ("headline", "heading", "paragraph", "list", "table", "figure")
        ),
    )
    (distance_from_candidate_path,) = tree.path_sums((n_top_candidates == 0) & ~is_text)

    n_siblings = tree.child_sums(np.ones(tree.size))[parent]
    container = parent[element]
    columns = [
        is_text,
        *(mask[element] for mask in (*is_tag.values(), *has_token.values())),
        has_marker,
        is_boilerplate,
        boilerplate_depth,
        *marker_depths,
        *path_features,
        np.log1p(chars),
        np.log1p(_safe_ratio(chars, n_tags + is_text)),
        np.log1p(_safe_ratio(chars, n_text_nodes)),
        _safe_ratio(link_chars, chars),
        _safe_ratio(prose_chars, chars),
        _safe_ratio(prose_chars, prose_chars[root]),
        _safe_ratio(chars, chars[root]),
        n_headlines > 0,
        n_articles > 0,
        n_top_candidates > 0,
        n_semantic > 0,
        n_semantic[root] > 0,
        np.minimum(n_headlines[root], 2),
        tree.depth,
        distance_from_candidate_path,
        np.minimum(tree.before(is_tag["headline"].astype(int)), 2),
        tree.before(is_top_candidate.astype(int)) > 0,
        _safe_ratio(tree.before(own_prose_chars), prose_chars[root]),
        np.log1p(n_siblings[element]),
        _safe_ratio(chars, chars[container]),
        _safe_ratio(
            link_chars[container] - link_chars[element],
            chars[container] - chars[element],
        ),
        np.log1p(
            _safe_ratio(chars[container] - chars[element], n_siblings[element] - 1)
        ),
        _safe_ratio(prose_chars[container], prose_chars[root]),
        _safe_ratio(link_chars[parent[container]], chars[parent[container]]),
        n_headlines[container] > 0,
    ]
    return np.column_stack(columns).astype(np.float32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
