"""Building blocks for composing column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Builder = TypeVar("Builder", bound=Callable)


def reusable(build: Builder) -> Builder:
    """Memoize an expression builder per JVM when all its arguments are strings or integers.

    Every expression node requires a Py4J call, which makes large expressions expensive to build.
    """

    @lru_cache(maxsize=256)
    def build_cached(gateway: object, *args, **kwargs):
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs):
        if all(isinstance(value, (str, int)) for value in (*args, *kwargs.values())):
            return build_cached(SparkContext._gateway, *args, **kwargs)
        return build(*args, **kwargs)

    return wrapper


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column with its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*alias_columns(fields))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_true(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the key of the first true condition, or `default` if none match."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
