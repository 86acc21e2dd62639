"""Schema definitions for the records a job reads and the documents it publishes."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# JSON field names reserved by the wire format.
TAG_FIELD = "_class"
PAYLOAD_FIELD = "payload"
EVENT_TYPE_FIELD = "eventType"


@dataclass(frozen=True)
class RecordType:
    """The wire format of one table's records.

    A single-field key decodes to that field's value; a composite key decodes to a struct. For a child type,
    `foreign_key` maps each field of the parent's key to the row field that references it.
    """

    tag: str
    row: StructType
    key_tag: str
    key: StructType
    foreign_key: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        missing_fields = [
            name for name in self.foreign_key.values() if name not in self.row.names
        ]
        if missing_fields:
            raise ValueError(
                f"the foreign key of {self.tag} names fields that its rows lack: {missing_fields}"
            )


@dataclass(frozen=True)
class DocumentType:
    """A parent record type and the child record type nested in it."""

    parent: RecordType
    child: RecordType

    def __post_init__(self):
        foreign_key_fields = [
            (name, self.child.row[child_field].dataType)
            for name, child_field in self.child.foreign_key.items()
        ]
        if foreign_key_fields != [
            (key_field.name, key_field.dataType) for key_field in self.parent.key
        ]:
            raise ValueError(
                f"the foreign key of {self.child.tag} does not match the key of {self.parent.tag}"
            )

    @classmethod
    def from_dict(cls, config: dict) -> "DocumentType":
        """Parse `{"parent": {...}, "child": {...}}`, where each entry has `RecordType` fields with schemas as DDL."""

        def parse_record_type(spec: dict) -> RecordType:
            row_schema = StructType.fromDDL(spec["row"])
            key_schema = StructType.fromDDL(spec["key"])
            return RecordType(
                spec["tag"],
                row_schema,
                spec["key_tag"],
                key_schema,
                spec.get("foreign_key", {}),
            )

        return cls(
            parse_record_type(config["parent"]), parse_record_type(config["child"])
        )
