"""Lines of delimited files, bound to columns by the header of their own file.

Files of one delivery may order their columns differently. Every line carries
its file's header, so fields find their column by name without a driver-side
list of layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Commas outside double quotes: an even number of quotes follows.
_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_fields(line: Column) -> Column:
    """The fields of a line, quotes still around those that have them."""
    return F.when(line.contains('"'), F.split(line, _SEPARATOR, -1)).otherwise(F.split(line, ",", -1))


def _unquoted(field: Column) -> Column:
    """Empty fields are null; quotes around a field go, doubled ones within become one."""
    inner = F.replace(F.regexp_replace(field, '^"|"$', ""), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).when(field != "", field)


def bind_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``lines`` with the named ``columns`` as text and ``rejected``.

    ``lines`` has ``header`` and ``text``. A column that the header lacks is
    null; a line with more or fewer fields than its header is rejected.
    """
    names = F.transform(split_fields(F.col("header")), lambda f: F.trim(_unquoted(f)))
    split = lines.withColumns({"_names": names, "_fields": split_fields(F.col("text"))})
    bound = {c: _unquoted(F.get("_fields", F.array_position("_names", F.lit(c)).cast("int") - 1)) for c in columns}
    size = F.coalesce(F.size("_fields"), F.lit(-1))
    return split.withColumns(bound | {"rejected": size != F.coalesce(F.size("_names"), F.lit(-2))}).drop("_names", "_fields")
