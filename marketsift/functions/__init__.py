"""Column expressions for messy marketplace text. All run in the JVM, and none raises on bad input."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a name as a single identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not guarantee this inside a branch or lambda."""
    return transform(array(value), lambda x: body(x))[0]
