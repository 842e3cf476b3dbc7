"""Optimiser barriers that prevent predicate pushdown or whole-stage codegen where they hurt performance."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(column: Column) -> Column:
    """Wrap a column in a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression at every reference. A filter on a
    generator's output is never pushed below the generator.
    """
    return F.explode(F.array(column))


def force_codegen_split(sql: str) -> str:
    """Wrap a SQL expression, preserving its value, so that Spark splits its projection's code into small methods.

    Whole-stage codegen fuses a projection into one method. With twenty feature lookups, that method runs slowly for
    many seconds before it is JIT-compiled, and with about thirty or more it is never compiled.
    Spark skips whole-stage codegen for projections that contain a higher-order function.
    """
    return f"if(exists(array(true), always -> always), {sql}, NULL)"
