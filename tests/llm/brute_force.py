"""Brute-force reference implementations of the corpus operators."""

import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import xxhash

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
LICENSE_MARKERS = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def fingerprint(text, shingle_size=4):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=4):
    """Map each id in an id-to-fingerprint dict to the smallest id in its connected component."""
    components = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in components else [root_id]
        components.setdefault(root_id, root_id)
        for current_id in queue:
            for other_id, other_fingerprint in fingerprints.items():
                if (
                    other_id not in components
                    and (other_fingerprint ^ fingerprints[current_id]).bit_count()
                    <= max_distance
                ):
                    components[other_id] = root_id
                    queue.append(other_id)
    return components


def find_known_secrets(text):
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def find_marker_positions(text):
    tokens = words(text)
    return [
        (label, i)
        for i in range(len(tokens))
        for label, phrase in LICENSE_MARKERS.items()
        if tokens[i : i + len(phrase)] == phrase
    ]


def build_benchmark_ngrams(items, ngram_size=13):
    ngrams = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for i in range(max(len(tokens) - ngram_size + 1, min(len(tokens), 1))):
            ngrams[tuple(tokens[i : i + ngram_size])].add(item_id)
    return ngrams


def measure_contamination(text, ngrams):
    """Return the word count, the number of words covered by benchmark n-grams, and the matched item ids."""
    tokens, matched_positions, matched_ids = words(text), set(), set()
    for ngram_size in set(map(len, ngrams)):
        for i in range(len(tokens) - ngram_size + 1):
            if item_ids := ngrams.get(tuple(tokens[i : i + ngram_size])):
                matched_positions.update(range(i, i + ngram_size))
                matched_ids |= item_ids
    return (
        len(tokens),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def find_proximity_matches(text, ngrams, slop):
    """Return the ids of items with an n-gram that occurs in order in `text`, allowing up to `slop` extra words."""
    tokens, matched_ids = words(text), set()
    for ngram, item_ids in ngrams.items():
        for i in range(len(tokens)):
            window = iter(tokens[i : i + len(ngram) + slop])
            if all(word in window for word in ngram):
                matched_ids |= item_ids
    return {str(item_id) for item_id in matched_ids - {None}}


def nearest(vectors, query_id, k):
    """Return the query's top `k` (id, score) pairs by dot product, given an id-to-vector dict."""
    ids = [other_id for other_id in vectors if other_id != query_id]
    products = np.array([vectors[other_id] for other_id in ids], np.float64) * np.array(
        vectors[query_id], np.float64
    )
    return sorted(
        zip(ids, products.cumsum(axis=1)[:, -1].tolist()),
        key=lambda pair: (-pair[1], pair[0]),
    )[:k]
