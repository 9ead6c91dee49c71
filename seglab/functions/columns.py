"""Scalar column expressions.

All helpers build built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.DoubleType, T.FloatType)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True when the cell is null, or NaN in a floating-point column."""
    c = F.col(name)
    if is_float_type(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_flags(df: DataFrame, columns: Sequence[str] | None = None) -> list[tuple[str, Column]]:
    """(name, missing-predicate) for the given columns, in schema order."""
    wanted = set(columns) if columns is not None else None
    return [(f.name, is_missing(f.name, f.dataType)) for f in df.schema.fields
            if wanted is None or f.name in wanted]


def nan_to_null(name: str, dtype: T.DataType | None = None) -> Column:
    """The column with NaN turned into null (other types pass through)."""
    c = F.col(name)
    if dtype is None or is_float_type(dtype):
        return F.when(~F.isnan(c), c)
    return c


def recode(col: Column, mapping: Mapping[object, object], default: object) -> Column:
    """Map listed values to labels; every other value, null included, gets ``default``."""
    expr = None
    for key, label in mapping.items():
        expr = (F.when(col == F.lit(key), F.lit(label)) if expr is None
                else expr.when(col == F.lit(key), F.lit(label)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def fixed_width_parts(col: Column, widths: Sequence[int]) -> list[Column]:
    """Cut a numeric code, printed as whole-number digits, into consecutive fixed-width parts.

    A short code gives short or empty trailing parts; null stays null.
    """
    digits = F.when(~F.isnan(col), col).try_cast("long").cast("string")
    parts, start = [], 1
    for width in widths:
        parts.append(F.substring(digits, start, width))
        start += width
    return parts


def _edge_text(value: float) -> str:
    return str(int(value)) if float(value).is_integer() else repr(float(value))


def interval_label(lo: float, hi: float) -> str:
    """Text of a right-closed interval, as ``(lo, hi]``."""
    return f"({_edge_text(lo)}, {_edge_text(hi)}]"


def cut_right_closed(col: Column, edges: Sequence[float],
                     labels: Sequence[str] | None = None) -> Column:
    """Label of the right-closed bin ``(e[i-1], e[i]]`` holding the value; null outside."""
    if labels is None:
        labels = [interval_label(lo, hi) for lo, hi in zip(edges[:-1], edges[1:])]
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def cut_index_right_closed(col: Column, edges: Sequence[float]) -> Column:
    """1-based index of the right-closed bin holding the value; null outside."""
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = (col > F.lit(lo)) & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def student_t_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom.

    p = I_x(df/2, 1/2) with x = df / (df + t^2), the regularized incomplete beta function
    from the Commons Math library that ships with Spark. Null in, null out.
    """
    x = F.try_divide(df, df + t * t)
    return F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"), (df / 2.0).cast("double"), F.lit(0.5).cast("double"),
    ).cast("double")


def inverse_log(col: Column, base: float = 10.0) -> Column:
    """base ** col: turns a log error back into a ratio."""
    return F.pow(F.lit(float(base)), col)


def row_sum(columns: Sequence[Column]) -> Column:
    """Sum across a row, skipping nulls (a bare + would give null)."""
    return sum((F.coalesce(c, F.lit(0)) for c in columns), F.lit(0))
