"""Benchmark decontamination: find documents that overlap with benchmark items using a positional inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
)

from kinfold.llm.columns import document_key, record, anti_join_keys
from kinfold.llm.inverted_index import build_index, get_indexed_documents, search_index
from kinfold.llm.spans import merged_spans
from kinfold.sources.storage import allocate_scratch_folder

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    slop: int = 2,
    min_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return one row per input row, measuring its n-gram overlap with `benchmark` (`item_id`, `text`).

    A word is a hit if it is part of an exact match of `window` consecutive words of an item, or of an entire shorter
    item. The output columns are:

    - `id_col`, `n_words` and `n_hit`: the document's id, word count and hit count;
    - `hit_spans`: the `start` and `end` word offsets of the hits;
    - `items`: the sorted ids, as strings, of the items with an exact match;
    - `near_items`: the same for items that only match with up to `slop` inserted words, which do not count as hits;
    - `contaminated`: whether there is at least one hit and at least `min_percent` of the words are hits;
    - `text_digest`: the hash of the text.

    Null document or item text is treated as empty. An item with a null id produces hits but is not listed, and
    duplicate items count once. Documents with null or duplicate ids are evaluated on their own text. Other columns are
    ignored.
    """
    index = build_index(
        docs,
        allocate_scratch_folder(docs.sparkSession),
        id_col=id_col,
        text_col=text_col,
    )
    matches_df = search_index(index, benchmark, window=window, slop=slop)
    is_exact = col("exact")
    doc_matches_df = matches_df.groupBy("key").agg(
        merged_spans(_collect_sorted_set(when(is_exact, struct("start", "end")))).alias(
            "hit_spans"
        ),
        _collect_sorted_set(when(is_exact, col("item_id"))).alias("items"),
        _collect_sorted_set(when(~is_exact, col("item_id"))).alias("near_items"),
    )
    spans, items, near_items = (
        coalesce(name, array()) for name in ("hit_spans", "items", "near_items")
    )
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        get_indexed_documents(index)
        .join(doc_matches_df, "key", "left")
        .select(
            col("key.id").alias(id_col),
            "n_words",
            n_hit.alias("n_hit"),
            spans.alias("hit_spans"),
            items.alias("items"),
            array_except(near_items, items).alias("near_items"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
            col("key.digest").alias("text_digest"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    min_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by `build_contamination_report`. Other rows, even with null or empty text, are unchanged."""
    report_df = build_contamination_report(
        docs,
        benchmark,
        id_col=id_col,
        text_col=text_col,
        window=window,
        slop=0,
        min_percent=min_percent,
    )
    report_key = record(id=col(id_col), digest=col("text_digest"))
    return anti_join_keys(
        docs,
        document_key(id_col, text_col),
        report_df.filter("contaminated").select(report_key),
    )


def _collect_sorted_set(values: Column) -> Column:
    return sort_array(collect_set(values))
