"""CSV documents carried in message bodies.

Spark's CSV reader works on files and ``from_csv`` on a single record.  A whole
CSV document held in one column value is cut into records and fields by regular
expressions, so documents of any number stay in Spark's own rows.  Writing CSV
lines stays in built-in Spark expressions.
"""

from __future__ import annotations

import csv
import io
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_csv_records(text: str | None, n_fields: int) -> list[list[str | None]] | None:
    """Records of a CSV text (comma, double-quote quoting with doubled quotes,
    quoted fields may hold CR and LF, LF or CRLF between records).

    Returns None when the text is not CSV or a record does not hold exactly
    ``n_fields`` fields.  An empty unquoted field becomes None; a quoted empty
    field stays an empty string.
    """
    if text is None:
        return None
    csv.field_size_limit(sys.maxsize)
    # Lines end at LF only, so a CR without one outside quotes is an error.
    reader = csv.reader(io.StringIO(text, newline="\n"), strict=True,
                        quoting=csv.QUOTE_NOTNULL)
    records = []
    try:
        for record in reader:
            if len(record) != n_fields:
                return None
            records.append(record)
    except csv.Error:
        return None
    return records


# One field: quoted with doubled inner quotes, or plain text that does not start with a quote.
# Possessive quantifiers keep long fields off the regular expression engine's stack.
_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",\\r\\n][^,\\r\\n]*+|)'

# The start of a quoted name, and one name of a header with the comma before it.  Unlike in
# records, text after a closing quote belongs to the name and the last quote may stay open.
_QUOTED = '"([^"]*+(?:""[^"]*+)*+)'
_NAME = rf'\G,({_QUOTED}(?:"[^,\r]*+|\z)|[^",\r][^,\r]*+|)(?:\r*+\z|(?=,))'


def csv_names(header: Column) -> Column:
    """The column names in the first line of a CSV text; NULL when a CR divides it."""
    line = F.concat(F.lit(","), F.regexp_replace(header, r"\r\z", ""))

    def name(field: Column) -> Column:
        quoted = F.regexp_extract(field, rf"\A{_QUOTED}", 1)
        return F.when(field.startswith('"'), F.concat(F.replace(quoted, F.lit('""'), F.lit('"')),
                                                      F.substr(field, F.length(quoted) + 3))).otherwise(field)

    whole = F.array_join(F.regexp_extract_all(line, F.lit(_NAME), F.lit(0)), "") == line
    return F.when(whole, F.transform(F.regexp_extract_all(line, F.lit(_NAME), F.lit(1)), name))


def csv_records(text: Column, n_fields: int | Column) -> Column:
    """``parse_csv_records`` as a column: array of records, each an array of strings."""
    n_fields = n_fields if isinstance(n_fields, Column) else F.lit(n_fields)
    record = F.concat(F.lit(rf"\G(?![\r\n]|\z)(?:{_FIELD},){{"), (n_fields - 1).cast("string"),
                      F.lit(rf"}}+{_FIELD}(?:\r*+\n|\r*+\z)"))
    field = rf"\G({_FIELD})(?:,|[\r\n]*+\z)"
    value = lambda f: (F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2),
                                                           F.lit('""'), F.lit('"')))
                       .when(f != "", f))
    records = F.regexp_extract_all(text, record, F.lit(0))
    # Matching ends at the first record that is not as it should be.
    return F.when(F.array_join(records, "") == text, F.transform(records, lambda r: F.transform(
        F.slice(F.regexp_extract_all(r, F.lit(field), F.lit(1)), 1, n_fields), value)))


def csv_field(c: Column) -> Column:
    """One CSV field: enclosed in double quotes (inner quotes doubled) when it
    holds a comma, double quote, CR or LF, or is empty; NULL is written as an
    empty unquoted field, so NULL and the empty string stay apart."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = text.rlike('[,"\r\n]') | (text == "")
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_line(*cols: Column) -> Column:
    """One CSV record line (without line end) of the given columns."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])
