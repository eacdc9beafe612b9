"""Declarative data quality rules, evaluated into a single report. Checks never modify data."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType

from civiclake import presets
from civiclake.functions.expressions import named_struct
from civiclake.functions.numbers import parse_number, safe_ratio
from civiclake.operators.common.columns import absent_columns, present_columns

REPORT_SCHEMA = (
    "check_name string, dataset_name string, check_status string, affected_rows bigint, "
    "total_rows bigint, affected_share double, severity string, description string, "
    "generated_at string"
)


@dataclass(frozen=True)
class Measurement:
    """Defines how to evaluate a rule on a table. Exactly one of the first three fields is set.

    An affected share above `warn_above` produces a warning with the given `severity`. Without a
    threshold, any violation fails the check. `needs` lists required columns, reported if missing.
    """

    counts: tuple[int, int] | None = None
    affected_row: Column | None = None
    repeated_key: Sequence[str] | None = None
    warn_above: float | None = None
    severity: str = "warning"
    needs: Sequence[str] = ()


def _missing_input_failure(*columns: str) -> Measurement:
    """Return a failing measurement for missing columns or a missing dataset."""
    return Measurement(counts=(1, 1), needs=columns)


@dataclass(frozen=True)
class Exists:
    """Check that the dataset exists and is readable."""

    name = "file_exists"
    description = "The dataset is in storage and can be read."

    def measure(self, df: DataFrame) -> Measurement:
        return Measurement(affected_row=F.lit(False))


@dataclass(frozen=True)
class HasColumns:
    """Check that the required columns are present. Reported counts are columns, not rows."""

    columns: Sequence[str]
    name: str = "required_columns"

    @property
    def description(self) -> str:
        return f"The {len(self.columns)} required columns are present."

    def measure(self, df: DataFrame) -> Measurement:
        counts = len(absent_columns(df, self.columns)), len(self.columns)
        return Measurement(counts=counts, needs=self.columns)


@dataclass(frozen=True)
class UniqueKey:
    """Check for duplicate keys. Nulls compare equal and missing key columns are ignored."""

    columns: Sequence[str]
    name: str = "duplicate_keys"

    @property
    def description(self) -> str:
        return f"No two rows may agree in {', '.join(self.columns)}."

    def measure(self, df: DataFrame) -> Measurement:
        key_columns = present_columns(df, self.columns)
        return (
            Measurement(repeated_key=key_columns)
            if key_columns
            else Measurement(affected_row=F.lit(False))
        )


@dataclass(frozen=True)
class MaxNullShare:
    """Warn with the given severity if a column's share of nulls or NaNs exceeds the threshold."""

    column: str
    max_missing_share: float = presets.MAX_MISSING_SHARE
    severity: str = "warning"

    @property
    def name(self) -> str:
        return f"missing_{self.column}"

    @property
    def description(self) -> str:
        return f"{self.column} may be missing in at most {self.max_missing_share:.0%} of the rows."

    def measure(self, df: DataFrame) -> Measurement:
        if self.column not in df.columns:
            return _missing_input_failure(self.column)
        is_missing = F.col(self.column).isNull()
        if isinstance(df.schema[self.column].dataType, (FloatType, DoubleType)):
            is_missing |= F.isnan(self.column)
        return Measurement(
            affected_row=is_missing,
            warn_above=self.max_missing_share,
            severity=self.severity,
            needs=[self.column],
        )


@dataclass(frozen=True)
class InRange:
    """Check that values are within inclusive bounds. Nulls and non-numeric text are ignored."""

    column: str
    minimum: float = float("-inf")
    maximum: float = float("inf")

    @property
    def name(self) -> str:
        return f"range_{self.column}"

    @property
    def description(self) -> str:
        return (
            f"Numbers in {self.column} must lie from {self.minimum} to {self.maximum}."
        )

    def measure(self, df: DataFrame) -> Measurement:
        if self.column not in df.columns:
            return _missing_input_failure(self.column)
        if isinstance(df.schema[self.column].dataType, NumericType):
            numeric_value = F.nanvl(F.col(self.column).cast("double"), F.lit(None))
        else:
            numeric_value = parse_number(self.column)
        is_out_of_range = ~numeric_value.between(self.minimum, self.maximum)
        return Measurement(affected_row=is_out_of_range, needs=[self.column])


@dataclass(frozen=True)
class OneOf:
    """Check that values are non-null and in the allowed set. Skipped if the column is missing."""

    column: str
    values: Sequence[str]
    name: str

    @property
    def description(self) -> str:
        return f"{self.column} must be one of {', '.join(self.values)}."

    def measure(self, df: DataFrame) -> Measurement | None:
        if self.column not in df.columns:
            return None
        return Measurement(
            affected_row=~F.col(self.column).isin(*self.values).eqNullSafe(True)
        )


Rule = Exists | HasColumns | UniqueKey | MaxNullShare | InRange | OneOf


def _names(columns: Sequence[str]) -> Column:
    return F.lit(list(columns)).cast("array<string>")


def _build_check_result(
    name: str,
    description: str,
    measurement: Measurement,
    affected: Column,
    total: Column,
    missing_names: Column,
) -> Column:
    """Build a check result struct. If any columns are missing, the check fails and lists them."""
    affected, total = (
        F.coalesce(count, F.lit(0)).cast("bigint") for count in (affected, total)
    )
    affected_share = safe_ratio(affected, total)
    missing_text = F.nullif(F.array_join(missing_names, ", "), F.lit(""))
    is_failure = missing_text.isNotNull() | (
        (affected > 0) & F.lit(measurement.warn_above is None)
    )
    is_warning = affected_share > F.lit(measurement.warn_above).cast("double")
    return named_struct(
        check_name=F.lit(name),
        check_status=F.when(is_failure, "fail")
        .when(is_warning, "warn")
        .otherwise("pass"),
        affected_rows=affected,
        total_rows=total,
        affected_share=affected_share,
        severity=F.when(is_failure, "error")
        .when(is_warning, measurement.severity)
        .otherwise("info"),
        absent_columns=missing_text,
        description=F.coalesce(
            F.concat(F.lit("Absent columns: "), missing_text), F.lit(description)
        ),
    )


def _evaluate_rules(
    df: DataFrame,
    rule_measurements: Sequence[tuple[Rule, Measurement]],
    build_result: Callable[[Rule, Measurement, Column, Column], Column],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Return one result per rule and group. All row-level rules share a single aggregation."""
    violation_flags = []
    shared_aggs = []
    result_dfs = []
    for index, (rule, measurement) in enumerate(rule_measurements):
        if measurement.counts:
            shared_aggs.append(
                build_result(rule, measurement, *map(F.lit, measurement.counts))
            )
        elif measurement.repeated_key:
            row_count = F.col("_size")
            uniqueness_result = build_result(
                rule,
                measurement,
                F.sum(F.when(row_count > 1, row_count)),
                F.sum(row_count),
            )
            key_counts_df = df.groupBy(*group_keys, *measurement.repeated_key).agg(
                F.count("*").alias("_size")
            )
            result_dfs.append(
                key_counts_df.groupBy(*group_keys).agg(
                    F.array(uniqueness_result).alias("findings")
                )
            )
        else:
            violation_flags.append(measurement.affected_row.alias(f"_rule{index}"))
            shared_aggs.append(
                build_result(
                    rule, measurement, F.count_if(f"_rule{index}"), F.count("*")
                )
            )
    if shared_aggs:
        grouped_flags = df.select(*group_keys, *violation_flags).groupBy(*group_keys)
        result_dfs.append(grouped_flags.agg(F.array(*shared_aggs).alias("findings")))
    return reduce(DataFrame.union, result_dfs).select(*group_keys, F.inline("findings"))


def run_checks(
    spark: SparkSession,
    datasets: Mapping[str, DataFrame | None],
    rules: Mapping[str, Sequence[Rule]],
    generated_at: datetime | None = None,
) -> DataFrame:
    """Evaluate each dataset's rules and return one report row per dataset and rule.

    A dataset that is missing or None fails `Exists`, and its other rules are skipped.
    """

    def build_report(
        df: DataFrame, rule_measurements: Sequence[tuple[Rule, Measurement]]
    ) -> DataFrame:
        def build_result(
            rule: Rule, measurement: Measurement, *counts: Column
        ) -> Column:
            missing_names = _names(absent_columns(df, measurement.needs))
            return _build_check_result(
                rule.name, rule.description, measurement, *counts, missing_names
            )

        return _evaluate_rules(df, rule_measurements, build_result)

    dataset_reports = []
    for name, suite in rules.items():
        df = datasets.get(name)
        if df is None:
            df, rule_measurements = spark.range(0), [
                (Exists(), _missing_input_failure())
            ]
        else:
            rule_measurements = [
                (rule, measurement)
                for rule in suite
                if (measurement := rule.measure(df))
            ]
        if rule_measurements:
            dataset_reports.append(
                build_report(df, rule_measurements).withColumn(
                    "dataset_name", F.lit(name)
                )
            )
    if not dataset_reports:
        raise ValueError("No rule applies to any of the datasets")
    timestamp = F.lit((generated_at or datetime.now(timezone.utc)).isoformat())
    report_df = reduce(DataFrame.unionByName, dataset_reports).withColumn(
        "generated_at", timestamp
    )
    return report_df.select(*StructType.fromDDL(REPORT_SCHEMA).names)


def check_each_file(
    paths_df: DataFrame, records_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Validate each delivered file separately and return one report row per `path` and rule.

    Each record includes its file's `path` and `absent_columns`; the columns listed there are null.
    A file in `paths_df` with no records fails `has_records`, and its other checks are skipped.
    """
    rule_measurements = [
        (rule, measurement)
        for rule in rules
        if (measurement := rule.measure(records_df))
    ]
    if not rule_measurements:
        raise ValueError("No rule applies to these files")

    def build_result(
        rule: Rule, measurement: Measurement, affected: Column, total: Column
    ) -> Column:
        missing_from_schema = _names(absent_columns(records_df, measurement.needs))
        missing_names = F.array_union(
            F.array_intersect("_absent", _names(measurement.needs)), missing_from_schema
        )
        if isinstance(rule, HasColumns):
            affected = F.size(missing_names)
        else:
            one_if_missing = F.when(F.size(missing_names) > 0, 1)
            affected = one_if_missing.otherwise(affected)
            total = one_if_missing.otherwise(total)
        result = _build_check_result(
            rule.name, rule.description, measurement, affected, total, missing_names
        )
        if isinstance(rule, OneOf):
            return F.when(~F.array_contains("_absent", rule.column), result)
        return result

    file_records_df = records_df.withColumnRenamed("absent_columns", "_absent")
    results_df = _evaluate_rules(
        file_records_df, rule_measurements, build_result, ["path", "_absent"]
    ).drop("_absent")
    description = "The file must be readable and hold at least one record."
    failure = _build_check_result(
        "has_records",
        description,
        _missing_input_failure(),
        F.lit(1),
        F.lit(1),
        _names([]),
    )
    empty_files_df = paths_df.join(
        records_df.select("path").distinct(), "path", "left_anti"
    )
    failures_df = empty_files_df.select("path", F.inline(F.array(failure)))
    return results_df.dropna(subset="check_name").unionByName(failures_df)


def filter_warnings_and_failures(report_df: DataFrame) -> DataFrame:
    """Return the report's warnings and failures."""
    return report_df.where(~F.col("check_status").eqNullSafe("pass"))


def count_orphans(child_keys_df: DataFrame, parent_keys_df: DataFrame) -> DataFrame:
    """Return a single-row summary of child rows with null or orphaned foreign keys.

    Both inputs must have exactly one column. Each is reduced to distinct keys before the join.
    """
    child_counts_df = child_keys_df.toDF("key").groupBy("key").count()
    parents_df = parent_keys_df.toDF("key").distinct().withColumn("known", F.lit(True))
    is_null_key = F.col("key").isNull()
    is_orphan = ~is_null_key & F.col("known").isNull()

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return child_counts_df.join(parents_df, "key", "left").agg(
        count_rows_where(F.lit(True)).alias("total_rows"),
        count_rows_where(is_null_key).alias("null_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
