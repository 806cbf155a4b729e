"""User-agent families from an ordered rule table.

A rule ``(facet, rule_order, match_text, family)`` matches when its text
occurs in the agent, case-sensitive; the lowest ``rule_order`` that matches
names the family, and ``Other`` stands for no match. The rules become one
``CASE WHEN contains`` expression, so agents are classified in the JVM, in
batch and streaming jobs alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "Other"
FACETS = ("browser", "os")


def load_rules(rules: DataFrame, facet: str) -> list[tuple[int, str, str]]:
    """The facet's rules as (rule_order, match_text, family), in order.

    They are read to the driver: rules are written by hand, so they don't grow with the logs.
    """
    rows = (
        rules.where(F.col("facet") == facet)
        .select("rule_order", "rule_id", "match_text", "family")
        .orderBy("rule_order", "rule_id")
        .collect()
    )
    return [(r.rule_order, r.match_text, r.family) for r in rows]


def family_expr(agent: Column, facet_rules: list[tuple[int, str, str]]) -> Column:
    """``CASE WHEN`` over the ordered rules; ``Other`` when none matches."""
    expr = None
    for _, text, family in facet_rules:
        cond = agent.contains(text)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    if expr is None:
        return F.lit(OTHER)
    return F.coalesce(expr.otherwise(F.lit(OTHER)), F.lit(OTHER))


def with_families(
    df: DataFrame,
    rules: DataFrame,
    facets=FACETS,
    agent_col: str = "user_agent",
    names: dict | None = None,
) -> DataFrame:
    """Add one family column per facet (named ``browser`` and ``os`` by default)."""
    names = names or {"browser": "browser", "os": "os"}
    return df.withColumns({names[f]: family_expr(F.col(agent_col), load_rules(rules, f)) for f in facets})
