"""Rule-based labeling that compiles ordered rules to a single CASE expression."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column

Condition = Callable[[Column], Column]
Rule = tuple[Condition, str | None]


def missing(value: Column) -> Column:
    """Match nulls. No other condition does, so without this rule nulls get the default label."""
    return value.isNull()


def at_most(limit: float) -> Condition:
    """Match values less than or equal to `limit`."""
    return lambda value: value <= limit


def below(limit: float) -> Condition:
    """Match values strictly less than `limit`."""
    return lambda value: value < limit


def at_least(limit: float) -> Condition:
    """Match values greater than or equal to `limit`."""
    return lambda value: value >= limit


def one_of(*choices: object) -> Condition:
    """Match values in `choices`."""
    return lambda value: value.isin(*choices)


def label_by_rules(
    column: ColumnOrName, rules: Sequence[Rule], default: str | None
) -> Column:
    """Return the label of the first matching rule, or `default` if no rule matches."""
    value = as_column(column)
    case_expr = None
    for condition, label in rules:
        case_expr = (F if case_expr is None else case_expr).when(
            condition(value), label
        )
    return (
        F.lit(default).cast("string")
        if case_expr is None
        else case_expr.otherwise(default)
    )


@dataclass(frozen=True)
class RuleSet:
    """Ordered rules and a default label, as a value object that can be stored in settings."""

    rules: tuple[Rule, ...]
    default: str | None

    def label(self, column: ColumnOrName) -> Column:
        """Label a column using these rules."""
        return label_by_rules(column, self.rules, self.default)

    @property
    def labels(self) -> list[str]:
        """All distinct non-null labels, in rule order."""
        all_labels = [label for _, label in self.rules] + [self.default]
        return [label for label in dict.fromkeys(all_labels) if label is not None]

    def position(self, label: ColumnOrName) -> Column:
        """Return the 1-based index in `labels`, to sort by rule order instead of alphabetically."""
        return F.array_position(F.lit(self.labels), as_column(label))
