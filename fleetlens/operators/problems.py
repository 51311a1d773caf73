"""The four-slot problem stack of each position.

Rules are ordered ``(condition, label)`` pairs supplied by the caller. Each
matching rule pushes its label: when slot 1 holds 'Normal' or 'Desconectado'
the label replaces it; otherwise the non-empty slots, with repeats removed
(first kept), move down behind the new label and the stack is cut or padded
to four. The new label is not compared with the old ones.

All rule conditions are evaluated once into an array of matched labels, which
is folded with ``aggregate``; the expression grows linearly with the number of
rules. A condition therefore sees the row as it was before the call; a rule
that reads a label set by an earlier rule goes in a later call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import config

Rule = tuple[Column, str]
SLOTS = ("problem_1", "problem_2", "problem_3", "problem_4")


def initial_stack() -> Column:
    return F.array(F.lit(config.PROBLEM_NORMAL), F.lit(""), F.lit(""), F.lit(""))


def push(stack: Column, label: Column) -> Column:
    """The stack after pushing one label."""
    replace_first = stack[0].isin(config.PROBLEM_NORMAL, config.PROBLEM_DISCONNECTED)
    replaced = F.concat(F.array(label), F.slice(stack, 2, 3))
    earlier = F.array_distinct(F.filter(stack, lambda x: x != F.lit("")))
    padding = F.array(F.lit(""), F.lit(""), F.lit(""), F.lit(""))
    shifted = F.slice(F.concat(F.array(label), earlier, padding), 1, 4)
    return F.when(F.coalesce(replace_first, F.lit(False)), replaced).otherwise(shifted)


def matched_labels(rules: Sequence[Rule]) -> Column:
    """Labels of the rules whose condition is true, in rule order (NULL is false)."""
    if not rules:
        return F.array().cast("array<string>")
    cells = [F.when(cond, F.lit(label)) for cond, label in rules]
    return F.filter(F.array(*cells), lambda x: x.isNotNull())


def apply_rules(stack: Column, rules: Sequence[Rule]) -> Column:
    if not rules:
        return stack
    return F.aggregate(matched_labels(rules), stack, push)


def problem_stack(df: DataFrame, rules: Sequence[Rule], stack_col: str = "problem_stack") -> DataFrame:
    """Adds the stack (``stack_col``) after applying ``rules`` to a fresh one."""
    return df.withColumn(stack_col, apply_rules(initial_stack(), rules))


def unpack(stack_col: str = "problem_stack") -> list[Column]:
    return [F.col(stack_col)[i].alias(name) for i, name in enumerate(SLOTS)]
