"""String helpers that follow Python's notion of white space.

Spark's ``trim`` only removes ASCII spaces, while the records come from Python
tools whose ``str.strip()`` also removes tabs, line breaks, Unicode spaces and
the separators U+001C..U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, as a Java regex class:
# \t \n \v \f \r, U+001C..U+001F, space, U+0085, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
PY_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
# The same characters as text.
PY_SPACES = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def py_strip(col: Column) -> Column:
    """``str.strip()``: drop leading and trailing Python white space, looking at both ends only."""
    return F.btrim(col, F.lit(PY_SPACES))


def non_blank(col: Column) -> Column:
    """The stripped text, or NULL when nothing but white space is left."""
    return F.nullif(py_strip(col), F.lit(""))


def first_non_blank(cols: list[Column]) -> Column:
    """Stripped value of the first column holding non-blank text."""
    if not cols:
        return F.lit(None).cast("string")
    return F.coalesce(*[non_blank(c) for c in cols])


def is_truthy_text(col: Column) -> Column:
    """Python truthiness of a text cell: present and non-empty (spaces count)."""
    return col.isNotNull() & (F.length(col) > 0)


def first_truthy_text(cols: list[Column]) -> Column:
    """Python's ``a or b or c`` over text cells, NULL when none is truthy."""
    if not cols:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(is_truthy_text(c), c) for c in cols])
