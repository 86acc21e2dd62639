"""Short change histories in a compact notation, with the expected document versions for each.

`P1=n` upserts parent 1 with the value n, and `C10>1=a` upserts child 10 under parent 1 with the value a. A trailing
`-` is a delete and `~` a tombstone. `1:n[a,b]` is a version of document 1, and `1:null` its deletion.
"""

import re

from pyspark.sql import DataFrame, SparkSession

PARENTS = (
    "seq BIGINT, changed_at TIMESTAMP, key STRING, op STRING, row STRUCT<value: STRING>"
)
CHILDREN = (
    PARENTS.replace("key STRING", "key STRUCT<history: STRING, number: INT>")
    + ", parent_key STRING"
)

# Maps each name to (events, expected versions), plus the expected versions under the legacy rules if they differ.
HISTORIES = {
    "children are added": ("P1=n C10>1=a C11>1=b", "1:n[a] 1:n[a,b]"),
    "never had a child": ("P1=n", ""),
    "children come first": ("C10>1=a C11>1=b P1=n", "1:n[a,b]"),
    "an update keeps its place": (
        "P1=n C11>1=a C10>1=b C11>1=c",
        "1:n[a] 1:n[a,b] 1:n[c,b]",
    ),
    "the last child is deleted": ("P1=n C10>1=a C10-", "1:n[a] 1:n[]"),
    "a returning child goes last": (
        "P1=n C10>1=a C11>1=b C10- C10>1=a",
        "1:n[a] 1:n[a,b] 1:n[b] 1:n[b,a]",
    ),
    "the parent is updated": ("P1=n C10>1=a P1=s", "1:n[a] 1:s[a]"),
    "the parent is deleted and returns": (
        "P1=n C10>1=a P1- C11>1=b P1=r",
        "1:n[a] 1:null 1:null 1:r[a,b]",
    ),
    "the parent is tombstoned": ("P1=n C10>1=a P1~ C11>1=b", "1:n[a] 1:null"),
    "a childless parent is deleted": ("P1=n P1-", ""),
    "a change is sent again": ("P1=n C10>1=a C10>1=a", "1:n[a] 1:n[a]"),
    "an unseen child is deleted": ("P1=n C10-", ""),
    "a child moves": (
        "P1=n P2=m C10>1=a C10>2=b C10-",
        "1:n[a] 1:n[] 2:m[b] 2:m[]",
        "1:n[a] 2:m[b] 2:m[]",
    ),
    "a child is tombstoned": ("P1=n C10>1=a C10~", "1:n[a] 1:n[]", "1:n[a]"),
    "a delete follows a tombstone": (
        "P1=n C10>1=a C10~ C10-",
        "1:n[a] 1:n[] 1:n[]",
        "1:n[a] 1:n[]",
    ),
    "a child moves back": (
        "P1=n C10>1=a C11>1=b C10>2=c C10>1=d",
        "1:n[a] 1:n[a,b] 1:n[b] 1:n[b,d]",
        "1:n[a] 1:n[a,b] 1:n[d,b]",
    ),
}
# Large enough that any conversion of `seq` to floating point would lose precision.
FIRST_SEQ = 2**60
MAX_HISTORY_LENGTH = max(len(events.split()) for events, *_ in HISTORIES.values())


def changes(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return the parent and child changes of all histories, with string parent keys and struct child keys."""
    parents, children = [], []
    for name, (events, *_) in HISTORIES.items():
        for seq, event in enumerate(events.split(), FIRST_SEQ):
            entity_type, entity_id, parent_id, op_symbol, value = re.fullmatch(
                r"([PC])(\d+)(?:>(\d+))?([=~-])(\w?)", event
            ).groups()
            op = {"=": "UPSERT", "-": "DELETE", "~": "TOMBSTONE"}[op_symbol]
            row = (value,) if value else None
            if entity_type == "P":
                parents.append((seq, None, f"{name}/{entity_id}", op, row))
            else:
                children.append(
                    (
                        seq,
                        None,
                        (name, int(entity_id)),
                        op,
                        row,
                        parent_id and f"{name}/{parent_id}",
                    )
                )
    return spark.createDataFrame(parents, PARENTS), spark.createDataFrame(
        children, CHILDREN
    )


def get_expected_versions(compat: bool) -> dict[str, str]:
    return {
        name: versions[-1 if compat else 0]
        for name, (_, *versions) in HISTORIES.items()
    }


def format_versions(versions: DataFrame) -> dict[str, str]:
    """Format document versions in the `HISTORIES` notation, keyed by history name."""
    formatted = {name: [] for name in HISTORIES}
    for version in versions.orderBy("seq", "key").collect():
        name, parent_id = version.key.split("/")
        if version.parent:
            formatted[name].append(
                f"{parent_id}:{version.parent.value}[{','.join(c.value for c in version.children)}]"
            )
        else:
            formatted[name].append(f"{parent_id}:null")
    return {name: " ".join(parts) for name, parts in formatted.items()}
