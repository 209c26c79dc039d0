"""Message formats: how a table's physical columns stand in the payload of a message.

``json`` is an object with a member for each column. ``csv`` is one record with the columns in
order; NULL is an empty field and empty text a pair of quotes. ``raw`` is a single column whose
text is the whole payload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FORMATS = ("json", "csv", "raw")
#: A csv field after its comma, quoted (with quotes doubled inside) or plain.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'


def csv_field(name: str) -> Column:
    """The column as one csv field, quoted if it has to be."""
    text = F.col(f"`{name}`").cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when((text == "") | text.rlike('[",\r\n]'), quoted).otherwise(text)


def csv_fields(record: Column, count: int) -> Column:
    """The texts of a csv record's fields; NULL unless the record has exactly ``count``."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CSV_FIELD), F.lit(1))
    whole = F.concat(F.lit(","), F.array_join(found, ",")) == F.concat(F.lit(","), record)

    def text(field: Column) -> Column:
        inside = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(field.startswith('"'), F.replace(inside, F.lit('""'), F.lit('"'))).when(field != "", field)

    return F.when((F.size(found) == count) & whole, F.transform(found, text))


def encode_value(names: Sequence[str], value_format: str) -> Column:
    """The payload text of the given columns."""
    if value_format == "csv":
        return F.concat_ws(",", *[csv_field(n) for n in names])
    if value_format == "raw":
        return F.col(f"`{names[0]}`").cast("string")
    return F.to_json(F.struct(*[F.col(f"`{n}`") for n in names]), {"ignoreNullFields": "false"})
