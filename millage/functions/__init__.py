"""Column expressions. All except the tile encoder use built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as built-in Spark functions do."""
    return F.col(col) if isinstance(col, str) else col


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def prevent_pushdown(col: Column) -> Column:
    """Block predicate pushdown so filters and joins do not re-evaluate an expensive expression.

    Spark pushes predicates below a projection by inlining the expression into them. It cannot
    push them below a generator, so the column is wrapped in one that yields exactly one row.
    """
    return F.explode(F.array(col))
