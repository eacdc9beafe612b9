"""A short-circuit cascade of quality rules, ordered by rejections per unit of cost.

Each rule is profiled on a sample. The full table is then evaluated with a single CASE expression
that stops at the first rule to reject a text, so cheap, selective rules reduce the work done by
expensive ones. Rule order affects the runtime and the reported rejection reason, but never which
documents are kept. Everything runs in the JVM.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.expressions import (
    ColumnOrName,
    evaluate_once,
    first_true,
    named_struct,
)
from civiclake.llm.corpus import text_or_empty
from civiclake.llm.quality_rules import ALL_RULES, Rule


@dataclass(frozen=True)
class RuleProfile:
    """A rule with its rejection rate and mean runtime per text, measured on a sample."""

    name: str
    rule: Rule
    selectivity: float = 0.0
    nanoseconds: float = 0.0

    @property
    def rejections_per_cost(self) -> float:
        return self.selectivity / max(self.nanoseconds, 1.0)


def _time_rule(name: str, is_rejected: Column) -> Column:
    """Return a rule's result with start and end times; Spark evaluates struct fields in order."""
    start_ns, end_ns = (
        F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")) for _ in range(2)
    )
    return named_struct(
        name=F.lit(name), began=start_ns, rejects=is_rejected, ended=end_ns
    )


class Cascade:
    """Quality rules in evaluation order. Ties are broken by lower cost, then by input order.

    Null texts are treated as empty, texts are never truncated, and a rule that returns null does
    not reject. Rows are evaluated independently, so duplicates and null ids need no special
    handling. Empty input produces empty output, and other columns are preserved.
    """

    def __init__(self, steps: list[RuleProfile]):
        if not steps:
            raise ValueError("A cascade needs at least one rule")
        self.steps = sorted(
            steps, key=lambda step: (-step.rejections_per_cost, step.nanoseconds)
        )

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        rules: Mapping[str, Rule] = ALL_RULES,
        sample_rows: int = 2000,
    ) -> "Cascade":
        """Estimate each rule's cost and selectivity on about `sample_rows` random documents."""
        fraction = min(1.0, sample_rows / max(docs.count(), 1))
        # Spark does no subexpression elimination in a lambda, so each rule's full cost is measured.
        measurements = evaluate_once(
            text_or_empty("text"),
            lambda text: F.array(
                *(_time_rule(name, rule(text)) for name, rule in rules.items())
            ),
        )
        estimates = (
            docs.sample(fraction, seed=0)
            .select(F.inline(measurements))
            .groupBy("name")
            .agg(
                F.count_if("rejects") / F.count("*"),
                F.avg(F.col("ended").cast("bigint") - F.col("began").cast("bigint")),
            )
        )
        stats = {name: metrics for name, *metrics in estimates.collect()}
        return cls(
            [
                RuleProfile(name, rule, *stats.get(name, ()))
                for name, rule in rules.items()
            ]
        )

    def rejected_by(self, text: ColumnOrName = "text") -> Column:
        """Return the name of the first rule that rejects the text, or null if none does."""
        return first_true(
            {step.name: step.rule(text_or_empty(text)) for step in self.steps}
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass every rule."""
        return docs.where(self.rejected_by().isNull())
