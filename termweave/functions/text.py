"""Column expressions for lines, terms, query words and numbers.

All but one are built-in Spark expressions that run inside whole-stage code
generation on the executors. The exception is the legacy double format, which
runs as an Arrow-batched pandas function.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Term pattern (Java regex, as evaluated by Spark). A term is a run of letters,
# digits, combining marks and '_'; or a whole line with no such character; or a
# run of other characters between words, trimmed of the white space that touches
# a word. It spells out a Unicode-aware word-boundary split.
TOKEN = (
    r"[\p{L}\p{Nd}\p{Mn}_]+"
    r"|\A[^\p{L}\p{Nd}\p{Mn}_]+\z"
    r"|(?:\A[^\p{L}\p{Nd}\p{Mn}_]*)?[^\p{L}\p{Nd}\p{Mn}_\s\x0B]"
    r"(?:[^\p{L}\p{Nd}\p{Mn}_]*\z|[^\p{L}\p{Nd}\p{Mn}_]*[^\p{L}\p{Nd}\p{Mn}_\s\x0B])?"
)

# Line terminators: CR LF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"

# A stored posting line: term, separator, document name, then an optional TAB
# and value. The separator is '_' in term-frequency exports and '___' in index
# exports; the document name holds neither '_' nor TAB.
POSTING_TF = r"(?s)\A(.*)_([^_\t]*)(?:\t([^\t]*))?\z"
POSTING_INDEX = r"(?s)\A(.*)___([^_\t]*)(?:\t([^\t]*))?\z"

# A finite decimal or exponent number such as 3, -0.5, .5 or 1.2E-4.
NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(body: Column | str) -> Column:
    """Array of the lines of a text.

    Every terminator ends a line, so a final terminator adds no empty line and an
    empty text has no line; empty lines between two terminators are kept.
    """
    parts = F.split(_col(body), LINE_BREAK, -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def extract_terms(text: Column | str) -> Column:
    """Array of the lower-cased terms of one line (or one whole text), left to right.

    Lower-casing is Spark's locale-independent Unicode mapping, applied per term.
    """
    return F.transform(F.regexp_extract_all(_col(text), F.lit(TOKEN), 0), lambda t: F.lower(t))


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def is_document_name(name: Column | str) -> Column:
    """False for hidden and marker entries, whose names start with '.' or '_'."""
    name = _col(name)
    return ~(name.startswith(".") | name.startswith("_"))


def query_words(query: Column | str) -> Column:
    """Words a query is matched with: lower-cased, split on the space character only,
    empty pieces dropped. Words are not tokenized, so 'cat,' stays 'cat,'."""
    return F.filter(F.split(F.lower(_col(query)), " ", -1), lambda w: w != "")


def parse_number(text: Column | str) -> Column:
    """The double a finite decimal or exponent number spells, else null."""
    text = _col(text)
    value = text.try_cast("double")
    ok = text.rlike(NUMBER) & ~F.isnan(value) & (F.abs(value) != float("inf"))
    return F.when(ok, value)


def _java_style(x: float) -> str | None:
    if x is None or math.isnan(x):
        return None
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digits, exponent = Decimal(repr(abs(x))).normalize().as_tuple()
    text = "".join(map(str, digits))
    lead = len(text) - 1 + exponent
    prefix = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        if lead >= 0:
            whole, frac = text[: lead + 1].ljust(lead + 1, "0"), text[lead + 1 :]
        else:
            whole, frac = "0", "0" * (-lead - 1) + text
        return f"{prefix}{whole}.{frac or '0'}"
    return f"{prefix}{text[0]}.{text[1:] or '0'}E{lead}"


@F.pandas_udf(StringType())
def _java_style_udf(values: pd.Series) -> pd.Series:
    return values.map(_java_style)


def java_double_string(x: Column | str) -> Column:
    """The shortest text that reads back to the same double, in the legacy export
    form: '1.0', '0.25', '1.0E-4' below 0.001, '1.5E7' from 10^7.

    The JVM's own double-to-text conversion is not always the shortest on this
    JDK, so the digits come from Python's shortest round-trip repr, applied per
    Arrow batch.
    """
    return _java_style_udf(_col(x))
