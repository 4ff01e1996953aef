"""Parsing of whole CSV files (RFC 4180) stored in a column, since Spark's CSV reader needs a path to read a file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def parse_csv_records(csv_files: DataFrame, column: str = "content") -> DataFrame:
    """Explode each file into one row per non-header record, with ``position`` (1-based), ``record`` and ``fields``.

    Lines end in LF or CRLF, and empty lines are skipped. An unterminated quote extends to the end of the file.
    """
    content = F.regexp_replace(column, rf"\A{_BYTE_ORDER_MARK}", "")
    records = F.array_remove(
        F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0), ""
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "record"), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return (
        csv_files.select("*", F.posexplode(records).alias("position", "record"))
        .drop(column)
        .filter("position > 0")
        .withColumns(
            {
                "position": F.col("position").cast("long"),
                "fields": F.transform(fields, _unquote),
            }
        )
    )


def _unquote(field: Column) -> Column:
    quoted, trailing = (
        F.regexp_extract(field, f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), trailing)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
