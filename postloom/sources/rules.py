"""Manually maintained keyword dictionaries for filtering, classifying and tagging postings."""

from collections.abc import Sequence
from copy import copy
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from postloom.operators.distribution import LookupTable
from postloom.sources.tables import has_table, read_table

MAX_RULES = 20_000


class Rule(NamedTuple):
    """A keyword in a rule set; the label is empty for plain keyword lists."""

    rule_set: str
    keyword: str
    label: str = ""


class RuleChange(NamedTuple):
    """Keywords to remove from their rule sets, regardless of label, and rules to append afterwards.

    Keywords are matched exactly. Existing keywords are not added again, so relabelling requires removing and re-adding.
    """

    removed: Sequence[Rule] = ()
    added: Sequence[Rule] = ()

    def apply(
        self, rule_set: str, rules: Sequence[tuple[str, str]]
    ) -> list[tuple[str, str]]:
        """Return a rule set's ``(keyword, label)`` pairs with this change applied."""
        removed_keywords = {
            rule.keyword for rule in self.removed if rule.rule_set == rule_set
        }
        updated_rules = [
            (keyword, label)
            for keyword, label in rules
            if keyword not in removed_keywords
        ]
        existing_keywords = {keyword for keyword, _ in updated_rules}
        for rule in self.added:
            if rule.rule_set == rule_set and rule.keyword not in existing_keywords:
                updated_rules.append((rule.keyword, rule.label))
                existing_keywords.add(rule.keyword)
        return updated_rules


class RuleBook:
    """Keyword rules grouped by rule set in precedence order, plus per-company industry overrides.

    Keywords are compiled into expressions, so a rule set's size is checked when a job requests it.
    Larger dictionaries are matched as tables by ``operators.substring_join``.
    """

    def __init__(
        self, keyword_rules: DataFrame, company_industries: DataFrame | None = None
    ):
        self._table = keyword_rules.select("rule_id", "rule_set", "keyword", "label")
        # Collect a small table up front; load a large one lazily, one rule set at a time.
        self._all_rules = _collect_if_small(self._table)
        self._sets: dict[str, list[tuple[str, str]]] = {}
        self._company_industries = company_industries

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RuleBook":
        """Load the rule book from ``data_dir``; the company overrides table is optional."""
        has_overrides = has_table(spark, data_dir, "company_industries")
        overrides = (
            read_table(spark, data_dir, "company_industries") if has_overrides else None
        )
        return cls(read_table(spark, data_dir, "keyword_rules"), overrides)

    def labelled(self, rule_set: str) -> list[tuple[str, str]]:
        """Return the ``(keyword, label)`` pairs in a rule set."""
        if rule_set not in self._sets:
            rules = self._all_rules or _collect_if_small(
                self._table.filter(col("rule_set") == rule_set)
            )
            if rules is None:
                raise ValueError(
                    f"The rule set {rule_set} may hold at most {MAX_RULES} keywords in this job."
                )
            self._sets[rule_set] = [
                (rule.keyword, rule.label)
                for rule in rules
                if rule.rule_set == rule_set
            ]
        return self._sets[rule_set]

    def keywords(self, rule_set: str) -> list[str]:
        """Return the keywords in a rule set."""
        return [keyword for keyword, _ in self.labelled(rule_set)]

    def changed(self, change: RuleChange) -> "RuleBook":
        """Return a copy with ``change`` applied, leaving this rule book and its tables unmodified."""
        affected_sets = {rule.rule_set for rule in (*change.removed, *change.added)}
        updated = copy(self)
        updated._sets = self._sets | {
            rule_set: change.apply(rule_set, self.labelled(rule_set))
            for rule_set in affected_sets
        }
        return updated

    @cached_property
    def company_industries(self) -> LookupTable | None:
        """Lookup table of ``company`` to ``company_industry`` overrides for joining to postings, if provided."""
        overrides = self._company_industries
        return (
            None
            if overrides is None
            else LookupTable(
                overrides.withColumnRenamed("industry", "company_industry")
            )
        )


def _collect_if_small(rules: DataFrame) -> list[Row] | None:
    rows = rules.take(MAX_RULES + 1)
    return sorted(rows) if len(rows) <= MAX_RULES else None
