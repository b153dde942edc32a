"""Column expressions that use only Spark built-in functions and return null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: ColumnOrName) -> Column:
    """Wrap a ``withColumn`` expression so downstream filters do not re-evaluate it.

    Predicate pushdown inlines a derived column's expression into every filter on it, which is
    expensive for parsing. Exploding a single-element array prevents this without changing the row
    count, because Catalyst cannot push a filter on a generator's output below the generator.
    """
    return F.explode(F.array(value))
