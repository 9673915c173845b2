"""Cleaning rules for delivered text cells, as Spark column expressions.

Everything stays inside the JVM (no Python UDF), so cleaning runs in the same
whole-stage-codegen span as the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import BENIGN, MALIGNANT, Spec

# A plain ASCII decimal number: optional sign, digits with optional fraction
# (or a bare fraction), optional exponent. Rejects inf, nan, 5d, 0x1p2, 1_0
# and non-ASCII digits, which Spark's own casts would accept or mangle.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


# White space stripped from both ends of a cell: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_ws(c: Column) -> Column:
    """Trim spaces, tabs and other white space at both ends (``trim`` leaves tabs)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_missing(c: Column) -> Column:
    return c.isNull() | (trim_ws(c) == "")


def plain_number(text: Column) -> Column:
    """The double value of ``text`` if it is a plain decimal number, else null."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def truncated(text: Column) -> Column:
    """The plain decimal number ``text`` cut toward zero, as a bigint; null if it is none or doesn't fit.

    Fraction digits that a decimal can't hold are cut off first, as a cast would round them.
    """
    held = F.regexp_replace(text, r"^([^.eE]*[.][0-9]{18})[0-9]+$", "$1")
    return F.when(text.rlike(PLAIN_DECIMAL), held.try_cast("decimal(38,18)")).try_cast("long")


def feature_number(c: Column) -> Column:
    """A delivered feature cell as a number: trimmed, decimal comma to dot, rounded half to even; null if it is none."""
    text = F.replace(trim_ws(c), F.lit(","), F.lit("."))
    return F.bround(plain_number(text), 0)


def within(number: Column, low: int, high: int) -> Column:
    """A whole number from ``low`` to ``high`` as an int, else null."""
    return F.when(number.between(low, high), number.cast("int"))


def id_value(c: Column) -> Column:
    """A delivered id cell: a plain decimal number truncated toward zero that fits 64 bits."""
    return truncated(trim_ws(c))


def class_label(text: Column, number: Column, spec: Spec) -> Column:
    """The label of a trimmed, lower-cased class text and its number by the rules of ``spec``, else null."""
    rules = [(text == word, label) for word, label in spec.class_words.items()]
    rules += [(text.contains(part), label) for part, label in spec.class_parts.items()]
    rules += [(number == value, label) for value, label in spec.class_numbers.items()]
    return F.coalesce(*[F.when(matches, F.lit(label)) for matches, label in rules]).cast("int")


def record_feature_value(c: Column, low: int = 1, high: int = 10) -> Column:
    """A key-value record feature: plain decimal text truncated toward zero, in range."""
    whole = truncated(trim_ws(c))
    return F.when(whole.between(low, high), whole.cast("int"))


def record_label_value(c: Column) -> Column:
    """A key-value record class: exactly benign or malignant, or numerically 2 or 4."""
    text = F.lower(trim_ws(c))
    number = plain_number(text)
    return (
        F.when(text == "benign", F.lit(BENIGN))
        .when(text == "malignant", F.lit(MALIGNANT))
        .when(number == BENIGN, F.lit(BENIGN))
        .when(number == MALIGNANT, F.lit(MALIGNANT))
        .cast("int")
    )


def header_key(c: Column) -> Column:
    """Normalised header spelling: trimmed, lower-cased, spaces to underscores."""
    return F.regexp_replace(F.lower(trim_ws(c)), " ", "_")


def file_extension(path: Column) -> Column:
    """Lower-cased extension of the file name in ``path``; empty when there is none."""
    return F.lower(F.regexp_extract(path, r"\.([^./\\]+)$", 1))
