"""Classify user agents by browser and operating system using an ordered list of rules."""

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import sql_literal

UNKNOWN_FAMILY = "Other"

# Rules are inlined into the query plan. Published rule sets have about a thousand rules.
MAX_RULES = 10_000

_PLAIN_WORDS_PATTERN = re.compile(r"[A-Za-z0-9 /;:,_|-]*")


class Rule(NamedTuple):
    """Maps user agents containing a match for `regex` to `family`. `kind` is "browser" or "os"."""

    kind: str
    regex: str
    family: str

    def fits_sql(self, text_expr: str) -> str:
        """Build a SQL predicate matching `text_expr`. Literal patterns skip the regex for speed."""
        if not _PLAIN_WORDS_PATTERN.fullmatch(self.regex):
            return f"{text_expr} RLIKE {sql_literal(self.regex)}"
        literals = self.regex.split("|")
        return " OR ".join(
            f"contains({text_expr}, {sql_literal(literal)})" for literal in literals
        )


class AgentRules:
    """User agent rules in precedence order. The first match determines the family.

    Order matters because most user agent strings also name the browsers they derive from.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.rules = [Rule(*rule) for rule in rules]

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> "AgentRules":
        """Load rules from a table of rule_id, kind, regex and family_name, by ascending rule_id."""
        sorted_df = rules_df.orderBy("rule_id").select("kind", "regex", "family_name")
        rules = sorted_df.take(MAX_RULES + 1)
        if len(rules) > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} agent rules")
        return cls(rules)

    def family_sql(self, kind: str, agent_expr: str) -> str:
        """Build SQL that maps `agent_expr` to its family. A null user agent is treated as empty."""
        text_expr = f"coalesce({agent_expr}, '')"
        when_clauses = " ".join(
            f"WHEN {rule.fits_sql(text_expr)} THEN {sql_literal(rule.family)}"
            for rule in self.rules
            if rule.kind == kind
        )
        default = sql_literal(UNKNOWN_FAMILY)
        return f"CASE {when_clauses} ELSE {default} END" if when_clauses else default

    def classify(self, df: DataFrame) -> DataFrame:
        """Add browser_family and os_family columns derived from the `agent` column."""
        return df.withColumns(
            {
                f"{kind}_family": F.expr(self.family_sql(kind, "agent"))
                for kind in ("browser", "os")
            }
        )


# Baseline rules covering common browsers and operating systems.
DEFAULT_RULES = AgentRules(
    [
        ("browser", r"(?i)(bot|spider|crawler)\b", "Crawler"),
        ("browser", r"Edg(e|A|iOS)?/", "Edge"),
        ("browser", r"OPR/|Opera", "Opera"),
        ("browser", r"SamsungBrowser/", "Samsung Internet"),
        ("browser", r"CriOS/|Chrome/\S+ Mobile", "Chrome Mobile"),
        ("browser", r"Chrom(e|ium)/", "Chrome"),
        ("browser", r"Firefox/|FxiOS/", "Firefox"),
        ("browser", r"MSIE |Trident/", "IE"),
        ("browser", r"Mobile\S* Safari/", "Mobile Safari"),
        ("browser", r"Safari/", "Safari"),
        ("os", r"Windows Phone", "Windows Phone"),
        ("os", r"Windows", "Windows"),
        ("os", r"iPhone|iPad|iPod", "iOS"),
        ("os", r"Mac OS X", "Mac OS X"),
        ("os", r"Android", "Android"),
        ("os", r"CrOS", "Chrome OS"),
        ("os", r"Linux", "Linux"),
    ]
)
