"""JSON encoding and decoding of message values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def encode_json(columns: list[str | Column]) -> Column:
    """Encode columns as one JSON object text per row, NULLs written as ``null``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def encode_json_bytes(columns: list[str | Column]) -> Column:
    """UTF-8 bytes of ``encode_json``, as a broker message value."""
    return encode_json(columns).cast("binary")


def decode_json(text: str | Column, schema: StructType) -> Column:
    """Parse JSON text into a struct of ``schema`` plus ``_corrupt_record``.

    A message that is not a JSON object, is cut off or followed by other text, or has a field whose JSON
    type does not fit the schema keeps its raw text in ``_corrupt_record``;
    absent fields and unknown fields are not errors.
    """
    col = F.col(text) if isinstance(text, str) else text
    # The parser stops after the first value; a field behind it shows that nothing else followed.
    wrapped = F.from_json(
        F.concat(F.lit('{"message":'), col, F.lit(',"complete":true}')),
        StructType([StructField("message", schema), StructField("complete", BooleanType()), StructField(CORRUPT, StringType())]),
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT,
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    message = wrapped.getField("message")
    whole = wrapped.getField(CORRUPT).isNull() & message.isNotNull() & wrapped.getField("complete").isNotNull()
    fields = [message.getField(f.name).alias(f.name) for f in schema.fields]
    return F.when(col.isNotNull(), F.struct(*fields, F.when(~whole, col).alias(CORRUPT)))
