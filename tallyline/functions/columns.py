"""Column helpers for conditions, sort keys and sums."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

format_iso_millis = Column | str


def column(value: format_iso_millis) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: format_iso_millis) -> Column:
    """Coalesce a null condition to false so that it can be safely negated."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. The result is never null."""
    return is_true(reduce(or_, conditions, F.lit(False)))


def first_matching_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or `otherwise` if there is none."""
    (name, condition), *rest = conditions.items()
    case_expr = F.when(condition, name)
    for name, condition in rest:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def all_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def nulls_last(*cols: format_iso_millis) -> list[Column]:
    """Return struct fields that sort by `cols` in ascending order, with nulls last."""
    return [field for col in map(column, cols) for field in (col.isNull(), col)]


def total(amount: format_iso_millis, where: Column | None = None) -> Column:
    """Return the exact sum of the non-null amounts matching `where`, or 0 if there are none."""
    filtered_amount = column(amount) if where is None else F.when(where, column(amount))
    return F.coalesce(F.sum(filtered_amount), F.lit(0))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]
