"""URL filtering with static rules and a learned tree of path templates.

Sites generate pages from templates, and pages that share a template tend to have similar quality.
The paths of each host form a tree, which is generalised from the root down:

- numbers and long hex ids become `{n}` and `{id}`;
- sibling segments with only a few URLs each are treated as variable and become `*`;
- the remaining siblings are sorted by bad-label rate, and adjacent ones with no significant
  difference merge into one branch, named after the alphabetically first with a `+` suffix.

If a template's smoothed bad-label rate is high, all of its URLs are blocked, labelled or not.
Subtrees within a size limit are processed in a single task. Only larger ones advance level by level
through aggregations and salted joins, so a host of any size is distributed across the cluster and
a deep tree does not delay other hosts.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.expressions import ColumnOrName, alias_columns, named_struct
from civiclake.llm.corpus import unused_column_name, flatten_last_struct, text_or_empty
from civiclake.operators.common.columns import present_columns
from civiclake.operators.common.skew import (
    adaptive_lookup,
    salted_lookup,
    with_group_aggregates,
)
from civiclake.session import get_shuffle_partitions
from civiclake.storage import release, stage

# Variable path components that can be detected by regex alone.
_PLACEHOLDER_PATTERNS = {
    "{id}": r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?!\d+\b)[0-9a-f]{16,})\b",
    "{n}": r"\d+",
}
_COUNT_COLUMNS = ("urls", "labelled", "bad")
# Siblings are grouped by grade: one of these sentinels, or their integer percentage of bad labels.
_RARE, _UNLABELLED = -2, -1


class _Pool(NamedTuple):
    """Aggregates for sibling branches: branch count, minimum name (`first`) and label counts."""

    grade: int
    members: int
    first: str
    labelled: int
    bad: int

    def merged(self, other: "_Pool") -> "_Pool":
        members = self.members + other.members
        first = min(self.first, other.first)
        labelled = self.labelled + other.labelled
        bad = self.bad + other.bad
        return _Pool(self.grade, members, first, labelled, bad)


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`, or ""."""
    host = F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path without its query or fragment, or "" if the URL has no `://`."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def _longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """Return the longest matching rule and its verdict. Ties go to the earlier rule."""
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    candidates = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, prefix = rule.partition("/")
        matches = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(
            slash + prefix
        )
        candidates.append(
            F.when(matches, named_struct(rule=F.lit(rule), verdict=F.lit(rules[rule])))
        )
    return F.coalesce(*candidates, no_match)


@dataclass(frozen=True)
class TemplateFilter:
    """A URL filter that learns path templates from labelled pages.

    Siblings with fewer than `min_support` URLs each are treated as variable. Two bad-label rates
    differ significantly if they are over `max_deviation` standard errors apart. A template's purity
    is its bad-label rate after adding `smoothing` pseudocounts per class, and it is blocked at or
    above `min_purity`. `task_leaves` limits the size of a subtree processed in a single task and
    does not affect the results.
    """

    min_support: int = 5
    max_deviation: float = 2.0
    smoothing: float = 2.0
    min_purity: float = 0.8
    task_leaves: int = 50_000

    def decide(
        self, pages: DataFrame, is_bad: Column, rules: Mapping[str, str]
    ) -> DataFrame:
        """Classify each `url`, adding `host`, `path`, `rule`, `verdict`, `template` and `purity`.

        `is_bad` is the row's label, or null if unlabelled. `rules` maps a host and path prefix,
        such as `example.org/en/`, to `allow` or `block`; rules also match subdomains. The longest
        matching rule sets the verdict, falling back to the learned templates if none matches.

        URLs that are null or lack `://` get an empty host and path, and share one template. Paths
        are never truncated in length or depth. Duplicate rows are each counted and get the same
        verdict. Unlabelled templates are allowed. Empty input produces empty output, and other
        columns are preserved.
        """
        host = extract_host("url")
        path = extract_path("url")
        normalized_path = path
        for placeholder, pattern in _PLACEHOLDER_PATTERNS.items():
            normalized_path = F.regexp_replace(normalized_path, pattern, placeholder)
        leaf = named_struct(host=host, shape=normalized_path).alias("leaf")
        templates = self._templates(pages.select(leaf, is_bad.alias("is_bad")))

        url_parts = named_struct(host=host, path=path).alias("parts")
        id_columns = present_columns(pages, ["page_id", "url"])
        keyed_pages = pages.select(
            F.struct("*").alias("row"), *id_columns, url_parts, leaf
        )
        scored = adaptive_lookup(keyed_pages, templates, ["leaf"], id_columns)
        host = F.col("parts.host")
        path = F.col("parts.path")
        matched_rule = _longest_matching_rule(host, path, rules)
        learned_verdict = F.when(F.col("purity") >= self.min_purity, "block").otherwise(
            "allow"
        )
        new_columns = named_struct(
            host=host,
            path=path,
            rule=matched_rule["rule"],
            verdict=F.coalesce(matched_rule["verdict"], learned_verdict),
            template="template",
            purity="purity",
        )
        return flatten_last_struct(
            scored.select("row.*", new_columns.alias(unused_column_name(pages)))
        )

    def _templates(self, labels: DataFrame) -> DataFrame:
        """Compute the `template` and `purity` of each distinct `leaf`.

        During traversal, `node` holds a leaf's host and generalised path prefix (`above`), and
        `rest` holds its unprocessed segments.
        """
        counts = F.count("*"), F.count("is_bad"), F.count_if("is_bad")
        root = named_struct(host="leaf.host", above=F.array().cast("array<string>"))
        leaves = labels.groupBy("leaf").agg(*counts).toDF("leaf", *_COUNT_COLUMNS)
        pending = stage(
            leaves.withColumns({"node": root, "rest": F.split("leaf.shape", "/")})
        )
        num_tasks = max(
            get_shuffle_partitions(labels), pending.count() // self.task_leaves
        )
        staged_dfs, ready_dfs = [pending], []
        while (large_nodes := self._large_nodes(pending)).count():
            staged_dfs.append(
                marked := stage(salted_lookup(pending, large_nodes, ["node"], ["leaf"]))
            )
            is_active = (F.size("rest") > F.col("shared")).eqNullSafe(True)
            ready_dfs.append(self._descend(marked.where(~is_active)))
            staged_dfs.append(
                pending := stage(
                    self._generalise(self._descend(marked.where(is_active)))
                )
            )

        small_subtrees = reduce(DataFrame.unionByName, ready_dfs, pending)
        schema = leaves.withColumn("template", F.lit("")).schema.toNullable()
        leaf_templates = stage(
            small_subtrees.withColumn(
                "task", F.pmod(F.xxhash64("node"), F.lit(num_tasks))
            )
            .groupBy("task")
            .applyInArrow(lambda subtrees: self._finish(subtrees), schema)
        )
        release(*staged_dfs)
        sum_columns = {"all_labelled": "labelled", "all_bad": "bad"}
        with_host = leaf_templates.withColumn("host", F.col("leaf.host"))
        with_totals = with_group_aggregates(
            with_host, ["host", "template"], ["leaf"], F.sum, sum_columns
        )
        purity = (F.col("all_bad") + self.smoothing) / (
            F.col("all_labelled") + 2 * self.smoothing
        )
        templates = stage(
            with_totals.select("leaf", "template", purity.alias("purity"))
        )
        release(leaf_templates)
        return templates

    def _differ(self, left: _Pool, right: _Pool) -> bool:
        """Return whether the bad-label rates differ under a two-proportion z-test."""
        pooled_rate = (left.bad + right.bad) / (left.labelled + right.labelled)
        std_error = math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / left.labelled + 1 / right.labelled)
        )
        return (
            abs(left.bad / left.labelled - right.bad / right.labelled)
            > self.max_deviation * std_error
        )

    def _new_names(self, pools: Iterable[_Pool]) -> Iterator[tuple[int, str]]:
        """Yield (grade, merged branch name) for each grade whose branches are merged.

        Each grade is tested against the current run's cumulative counts, so a series of small
        differences cannot chain clean and bad branches together.
        """
        runs = []
        for pool in sorted(pools):
            current_run, grades = runs[-1] if runs else (None, [])
            if (
                current_run
                and current_run.grade >= 0
                and not self._differ(current_run, pool)
            ):
                runs[-1] = current_run.merged(pool), [*grades, pool.grade]
            else:
                runs.append((pool, [pool.grade]))
        for run, grades in runs:
            if run.members > 1 and run.grade != _UNLABELLED:
                yield from (
                    (grade, "*" if grade == _RARE else f"{run.first}+")
                    for grade in grades
                )

    def _finish(self, subtrees: pa.Table) -> pa.Table:
        """Generalise entire subtrees in memory and add each leaf's `template`."""
        leaves = subtrees.to_pylist()
        leaves_by_node = defaultdict(list)
        for leaf in leaves:
            leaves_by_node[leaf["node"]["host"], *leaf["node"]["above"]].append(leaf)
        stack = [(node_leaves, 0) for node_leaves in leaves_by_node.values()]
        while stack:
            node_leaves, depth = stack.pop()
            branches = defaultdict(list)
            pools = {}
            grades = {}
            for leaf in node_leaves:
                if depth < len(leaf["rest"]):
                    branches[leaf["rest"][depth]].append(leaf)
            for name, branch in branches.items():
                urls, labelled, bad = (
                    sum(leaf[col] for leaf in branch) for col in _COUNT_COLUMNS
                )
                bad_percent = 100 * bad // labelled if labelled else _UNLABELLED
                grade = grades[name] = _RARE if urls < self.min_support else bad_percent
                pool = _Pool(grade, 1, name, labelled, bad)
                pools[grade] = pools[grade].merged(pool) if grade in pools else pool
            new_names, children = dict(self._new_names(pools.values())), defaultdict(
                list
            )
            for name, branch in branches.items():
                for leaf in branch:
                    leaf["rest"][depth] = new_names.get(grades[name], name)
                    children[leaf["rest"][depth]].append(leaf)
            stack += [
                (child, depth + 1) for child in children.values() if len(child) > 1
            ]
        templates = ["/".join(leaf["node"]["above"] + leaf["rest"]) for leaf in leaves]
        return subtrees.select(["leaf", *_COUNT_COLUMNS]).append_column(
            "template", [templates]
        )

    def _large_nodes(self, leaves: DataFrame) -> DataFrame:
        """Return nodes exceeding `task_leaves`, with their common prefix length as `shared`."""
        matches = F.zip_with(F.min("rest"), F.max("rest"), lambda x, y: x.eqNullSafe(y))
        prefix_len = (
            F.array_position(F.array_append(matches, False), False).cast("int") - 1
        )
        node_stats = leaves.groupBy("node").agg(
            F.count("*").alias("count"), prefix_len.alias("shared")
        )
        return node_stats.where(F.col("count") > self.task_leaves).drop("count")

    @staticmethod
    def _descend(leaves: DataFrame) -> DataFrame:
        """Move each leaf's first `shared` segments, if any, from `rest` to `node.above`."""
        steps = F.zeroifnull("shared")
        prefix = F.concat("node.above", F.slice("rest", 1, steps))
        suffix = F.slice("rest", steps + 1, F.size("rest"))
        updated = leaves.withColumns(
            {"node": F.col("node").withField("above", prefix), "rest": suffix}
        )
        return updated.drop("shared")

    def _generalise(self, leaves: DataFrame) -> DataFrame:
        """Generalise one level of large nodes. Grades per node are bounded at any fan-out."""
        urls, labelled = F.col("urls"), F.col("labelled")
        bad_percent = F.when(labelled > 0, F.expr("100 * bad div labelled")).otherwise(
            _UNLABELLED
        )
        with_segment = leaves.withColumn("segment", F.col("rest")[0])
        branches = (
            with_segment.groupBy("node", "segment")
            .agg(*alias_columns({name: F.sum(name) for name in _COUNT_COLUMNS}))
            .withColumn(
                "grade", F.when(urls < self.min_support, _RARE).otherwise(bad_percent)
            )
        )
        pools = branches.groupBy("node", "grade").agg(
            F.count("*"), F.min("segment"), F.sum(labelled), F.sum("bad")
        )

        def assign_merged_names(node_pools: pa.Table) -> pa.Table:
            pool_rows = node_pools.select(_Pool._fields).to_pylist()
            names_by_grade = dict(self._new_names(_Pool(**pool) for pool in pool_rows))
            names = pa.array(
                (names_by_grade.get(pool["grade"]) for pool in pool_rows), pa.string()
            )
            return node_pools.select(["node", "grade"]).append_column("name", names)

        schema = pools.select(
            "node", "grade", F.lit("").alias("name")
        ).schema.toNullable()
        new_names = (
            pools.toDF("node", *_Pool._fields)
            .groupBy("node")
            .applyInArrow(assign_merged_names, schema)
        )
        renamed = salted_lookup(
            branches, new_names, ["node", "grade"], ["segment"], "inner"
        )
        join_keys = ["node", "segment"]
        joined = salted_lookup(
            with_segment, renamed.select(*join_keys, "name"), join_keys, ["leaf"]
        )
        suffix = F.array_prepend(
            F.slice("rest", 2, F.size("rest")), F.coalesce("name", "segment")
        )
        return self._descend(
            joined.withColumns({"rest": suffix, "shared": F.lit(1)}).drop(
                "segment", "name"
            )
        )
