"""Named validation rules for raw string fields.

A field may be a dotted path into a struct; the rule is then named after the leaf field and fails
if a parent is null. To define a custom rule, give ``Rule`` a function returning a boolean column.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnan,
    lit,
    nanvl,
    regexp_extract_all,
    when,
)

from feedwell.functions.numbers import int_value, is_number, to_double


@dataclass(frozen=True)
class Rule:
    """A condition that valid rows satisfy. Built lazily because columns need an active session."""

    name: str
    condition: Callable[[], Column]

    def holds(self) -> Column:
        """Return the condition, treating null as a failure."""
        return coalesce(self.condition(), lit(False))


def _field_rule(field: str, predicate: Callable[[Column], Column]) -> Rule:
    return Rule(field.rpartition(".")[2], cache(lambda: predicate(col(field))))


def required(field: str) -> Rule:
    """Require a non-null value. Empty strings pass."""
    return _field_rule(field, lambda value: value.isNotNull())


def int_like(field: str) -> Rule:
    """Require a plain decimal whose integer part fits in 32 bits: ``12.75``, but not ``1e3``."""
    return _field_rule(field, lambda value: int_value(value).isNotNull())


def positive_int(field: str) -> Rule:
    """Require an int-like value with a positive integer part, so ``0.5`` fails."""
    return _field_rule(field, lambda value: int_value(value) > 0)


def numeric(field: str) -> Rule:
    """Require a floating-point number. NaN and infinite values pass."""
    return _field_rule(field, is_number)


def not_nan(field: str) -> Rule:
    """Require a number other than NaN."""
    return _field_rule(field, lambda value: is_number(value) & ~isnan(to_double(value)))


def positive(field: str) -> Rule:
    """Require a positive number. NaN fails, even though Spark orders it above all other numbers."""

    def is_positive(value: Column) -> Column:
        return is_number(value) & (nanvl(to_double(value), lit(0.0)) > 0)

    return _field_rule(field, is_positive)


def not_above(field: str, max_field: str) -> Rule:
    """Require that one int-like field does not exceed another.

    Unparseable values pass here and are left to each field's own rule, so that the same error
    is not reported twice.
    """

    def condition() -> Column:
        return coalesce(int_value(col(field)) <= int_value(col(max_field)), lit(True))

    return Rule(f"{field}_over_{max_field}", cache(condition))


def failed_rules(rules: Iterable[Rule]) -> Column:
    """Return the sorted names of the rules that a row fails.

    The array is built from a delimited string because Spark's array filters do not support codegen.
    """
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    failed_names = concat_ws(
        "\n", *[when(~rule.holds(), rule.name) for rule in sorted_rules]
    )
    return regexp_extract_all(failed_names, lit(".+"), 0)
