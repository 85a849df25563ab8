"""Scalar functions implemented as Spark SQL expressions.

Each function takes SQL expressions (usually column names) and returns one, for use in
``selectExpr``, ``where`` or ``exprs``. They use only built-in functions, so they run in generated
code, and they are independent of the session time zone and ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as ``agg`` that don't accept strings."""
    return [F.expr(text) for text in expressions]


def evaluate_once(*expressions: str) -> str:
    """Evaluate expensive expressions exactly once per row, producing one column each.

    Spark inlines an ordinary projection into every filter and lambda that references it. It cannot
    inline a generator, so this wraps the expressions in one that yields a single row.
    """
    return f"inline(array(struct({', '.join(expressions)})))"


def sql_string_literal(text: str) -> str:
    """Return ``text`` as a SQL string literal, also escaping Spark's ``${...}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
