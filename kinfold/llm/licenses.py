"""Licence detection with a positional index of rare words.

Each word of a template weighs its inverse document frequency in the corpus. The index lists, for a template's heaviest
words, the places that they have in it. It takes so many of them that the others cannot reach the least score on their
own, so no match is lost. A file's indexed words vote for the place where a template would start, the template's other
postings are intersected with the file at that place, and its key phrases are verified.

Only built-in functions are used, and no text is shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    concat,
    explode,
    expr,
    flatten,
    forall,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
)

from kinfold.functions.sql import literal, struct_of
from kinfold.llm.columns import (
    append_struct_fields,
    let,
    lower_ascii,
    record,
    sanitize_text,
)
from kinfold.llm.license_templates import (
    MARKER_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    *,
    text_col: str = "text",
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    markers: Mapping[str, str] = MARKER_PHRASES,
    min_score: float = 0.7,
    slack: int = 2,
) -> DataFrame:
    """Append `n_words`, `markers` and `licenses`. Words are counted from 0, and A to Z match either case.

    `markers` lists every place (`label`, `word`) where the words of a marker phrase stand in a row. `licenses` lists
    for each matching template its best match (`label`, `word`, `score`), the first of equals. The score is the share of
    the template's weight that stands within `slack` words of its place; it is at least `min_score`. Both lists are
    sorted by place, and empty for a null or empty text. The texts are read twice, first for the document frequencies,
    in which a repeated row counts each time.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must lie in (0, 1]")
    words = regexp_extract_all(
        lower_ascii(sanitize_text(text_col)), lit(WORD_PATTERN), 0
    )
    vocabulary = {
        word for template in templates for word in tokenize_words(template.text)
    }
    idf = compute_idf(docs, words, vocabulary)
    postings = build_rare_word_postings(templates, idf, min_score)
    triggers = {*postings, *(tokenize_words(phrase)[0] for phrase in markers.values())}

    def scan(words: Column, places: Column) -> Column:
        matches = _score_template_matches(
            words,
            _find_match_candidates(words, places, postings),
            _build_template_catalogue(templates, idf),
            slack,
        )
        return record(
            n_words=size(words).cast("long"),
            markers=_find_marker_positions(words, places, markers),
            licenses=_select_best_per_template(
                F.filter(matches, lambda match: match["score"] >= min_score)
            ),
        )

    def places_of_triggers(words: Column) -> Column:
        places = transform(
            words, lambda word, place: when(word.isin(*sorted(triggers)), place)
        )
        return F.filter(places, lambda place: place.isNotNull())

    return append_struct_fields(
        docs,
        let(
            words,
            lambda words: let(
                places_of_triggers(words), lambda places: scan(words, places)
            ),
        ),
    )


def tokenize_words(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def compute_idf(
    docs: DataFrame, words: Column, vocabulary: set[str]
) -> dict[str, float]:
    """The smoothed IDF of each word of `vocabulary` over all documents. One row per word is collected."""
    present = array_distinct(
        F.filter(words, lambda word: word.isin(*sorted(vocabulary)))
    )
    # Every document holds the empty word, which thus counts the documents.
    counts = dict(
        docs.select(explode(array_append(present, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0))) + 1
        for word in vocabulary
    }


def build_rare_word_postings(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float], min_score: float
) -> dict[str, list[tuple[int, int]]]:
    """For each word, the (template, place) where it is among the rarest, of which any match must have one."""
    postings = defaultdict(list)
    for number, template in enumerate(templates):
        words = tokenize_words(template.text)
        total = unindexed = sum(idf[word] for word in words)
        for place, word in sorted(
            enumerate(words), key=lambda posting: -idf[posting[1]]
        ):
            if unindexed < min_score * total - 1e-6:
                break
            postings[word].append((number, place))
            unindexed -= idf[word]
    return postings


def _find_marker_positions(
    words: Column, places: Column, markers: Mapping[str, str]
) -> Column:
    phrases = _array_sql(
        struct_of({"label": literal(label), "words": _word_array_sql(text)})
        for label, text in markers.items()
    )

    def starting_at(place: Column) -> Column:
        found = F.filter(
            expr(phrases),
            lambda it: F.slice(words, place + 1, size(it["words"])) == it["words"],
        )
        return transform(
            found, lambda it: record(label=it["label"], word=place.cast("long"))
        )

    return flatten(transform(places, starting_at))


def _find_match_candidates(
    words: Column, places: Column, postings: Mapping[str, list[tuple[int, int]]]
) -> Column:
    """Each distinct (`template`, `start`) that puts an indexed word of the file on its place in the template."""
    entries = (
        _array_sql(struct_of({"template": n, "place": at}) for n, at in entry)
        for entry in postings.values()
    )
    index = expr(
        f"map_from_arrays({_array_sql(map(literal, postings))}, {_array_sql(entries)})"
    )

    def look_up(place: Column) -> Column:
        return transform(
            coalesce(index[words[place]], array()),
            lambda posting: record(
                template=posting["template"], start=place - posting["place"]
            ),
        )

    return _deduplicate_sorted(
        sort_array(flatten(transform(places, look_up))), lambda proposal: proposal
    )


def _score_template_matches(
    words: Column, proposals: Column, catalogue: Column, slack: int
) -> Column:
    """The proposals with their `label` and `score`, which is 0 where a key phrase is missing."""

    def around(place: Column, length: Column | int) -> Column:
        first = greatest(place - slack, lit(0))
        return F.slice(
            words, first + 1, greatest(place + length + slack - first, lit(0))
        )

    def match(proposal: Column) -> Column:
        template = catalogue[proposal["template"]]
        start = proposal["start"]
        missing = F.filter(
            template["weights"],
            lambda _, at: ~array_contains(around(start + at, 1), template["words"][at]),
        )
        passage = concat(
            lit(" "), array_join(around(start, size(template["words"])), " "), lit(" ")
        )
        verified = forall(
            template["key_phrases"], lambda phrase: passage.contains(phrase)
        )
        score = when(
            verified, aggregate(missing, lit(1.0), lambda rest, weight: rest - weight)
        ).otherwise(0.0)
        return proposal.withField("label", template["label"]).withField("score", score)

    return transform(proposals, match)


def _select_best_per_template(matches: Column) -> Column:
    def by_merit(it: Column) -> Column:
        return record(
            template=it["template"], shortfall=-it["score"], start=it["start"], match=it
        )

    def by_place(ranked: Column) -> Column:
        word = greatest(ranked["match"]["start"], lit(0)).cast("long")
        return record(
            word=word, label=ranked["match"]["label"], score=ranked["match"]["score"]
        )

    best = _deduplicate_sorted(
        sort_array(transform(matches, by_merit)), lambda ranked: ranked["template"]
    )
    return transform(
        sort_array(transform(best, by_place)),
        lambda it: record(label=it["label"], word=it["word"], score=it["score"]),
    )


def _deduplicate_sorted(ordered: Column, key: Callable[[Column], Column]) -> Column:
    return let(
        ordered,
        lambda items: F.filter(
            items, lambda it, at: ~key(it).eqNullSafe(key(get(items, at - 1)))
        ),
    )


def _build_template_catalogue(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> Column:
    """The templates as one constant, with weights that sum to 1 and key phrases that have a blank at either end."""

    def entry(template: LicenseTemplate) -> str:
        weights = [idf[word] for word in tokenize_words(template.text)]
        return struct_of(
            {
                "label": literal(template.label),
                "words": _word_array_sql(template.text),
                "weights": _array_sql(
                    f"{weight / sum(weights)!r}D" for weight in weights
                ),
                "key_phrases": _array_sql(
                    literal(f" {' '.join(tokenize_words(phrase))} ")
                    for phrase in template.key_phrases
                ),
            }
        )

    return expr(_array_sql(map(entry, templates)))


def _word_array_sql(text: str) -> str:
    return _array_sql(map(literal, tokenize_words(text)))


def _array_sql(elements) -> str:
    return f"array({', '.join(elements)})"
