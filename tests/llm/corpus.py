"""Small test corpora. All texts, keys and credentials in them are synthetic."""

import random

import pyarrow as pa

SYLLABLES = {
    "en": "the and ing er th on re st ly ness ough wh".split(),
    "de": "sch ung ein keit ich ver zu ü ß tz pf au".split(),
    "ru": "на ост ни при ско жи вы ла ём ще".split(),
}
# Names that may collide with an operator's internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "key",
    "row",
    "id",
    "words",
    "label",
    "fingerprint",
    "n_tokens",
    "secrets",
    "a.b",
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
)


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(f"{seed}-{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang) tuples, adding columns with conflicting names."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row))
        | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def make_edge_case_rows(first_id=9000):
    """Return rows with null, empty, blank, non-alphabetic and very long texts, a null id, and duplicate rows and ids."""
    texts = [
        None,
        "",
        " \t\n",
        "12 + 34 = 46",
        "😀 \x00 İ K ß",
        generate_text("long", 110_000),
        "z" * 30_000,
    ]
    rows = [(first_id + i, text) for i, text in enumerate(texts)]
    duplicate_row = (first_id + 20, generate_text("twice", 40))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], generate_text("same id", 40)),
        (None, generate_text("no id", 40)),
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
