"""Mappings: ordered column rules that transform a raw table into a curated one.

A mapping document is a JSON object that maps target columns to rules. A rule is one of:

``"upper(trim(loan_ref))"``
    Any Spark SQL expression that is valid in a projection, including windows and ``explode``.
    It runs as written, under the session's ANSI setting.
``{"total": "count(*)", "within": ["file_name"]}``
    An aggregate over the row's group.
``{"rank": "current_actual_upb", "within": ["file_name"], "descending": true}``
    The row's rank in its group. Ties share a rank and nulls come last.

The last two are equivalent to the corresponding SQL window functions, but do not process a whole
group in one task. Use them where a group can be a large share of the table.

A load applies its mapping to each file independently, even when it reads many together: the file is
added to every grouping key and window partition. In that case, simple aggregates and ranks written
as SQL windows are computed like the two forms above, because a single file may dominate the load.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from importlib import resources

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from loanlake.frames import make_unique_column_name
from loanlake.operators.ranking import with_group_rank, with_group_total
from loanlake.storage import read_document

_NAMES = r"[a-z_]\w*(?:\s*,\s*[a-z_]\w*)*"
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""\br'[^']*'|\br"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_QUOTED_OR_COMMENT = re.compile(rf"({_QUOTED})|{_COMMENT}", re.IGNORECASE | re.DOTALL)
_QUOTED_OR_WINDOW = re.compile(
    rf"""(?P<quoted>{_QUOTED})
    | \b(?P<total>(?:count|sum|min|max|avg)\(\s*(?:\*|\w+)\s*\))
        \s*OVER\s*\(\s*(?:PARTITION\s+BY\s+(?P<total_within>{_NAMES})\s*)?\)
    | \brank\(\)\s*OVER\s*\(\s*(?:PARTITION\s+BY\s+(?P<rank_within>{_NAMES})\s+)?
        ORDER\s+BY\s+(?P<rank>[a-z_]\w*)
        \s+(?:(?P<descending>DESC)(?:\s+NULLS\s+LAST)?|(?:ASC\s+)?NULLS\s+LAST)\s*\)
    | \bOVER\s*\(\s*(?P<grouping>(?:PARTITION|DISTRIBUTE|CLUSTER)\s+BY\b)?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)


class MappingError(ValueError):
    """A mapping document or rule that cannot be applied."""


@dataclass(frozen=True)
class GroupTotal:
    total: str
    within: Sequence[str]


@dataclass(frozen=True)
class GroupRank:
    rank: str
    within: Sequence[str]
    descending: bool = False


Rule = str | Column | GroupTotal | GroupRank


def parse_mapping(document: str) -> dict[str, Rule]:
    """Parse a mapping document into rules, preserving their order."""
    try:
        rules = json.loads(document)
    except json.JSONDecodeError as error:
        raise MappingError(f"The mapping is not valid JSON: {error}") from error
    if not isinstance(rules, dict):
        raise MappingError("The mapping must be a JSON object")
    return {target: _parse_rule(target, rule) for target, rule in rules.items()}


def read_mapping(location: str) -> dict[str, Rule]:
    """Read and parse the mapping document at ``location``."""
    return parse_mapping(read_document(location))


def bundled_mapping(name: str) -> dict[str, Rule]:
    """Load the named mapping from the package's ``mappings`` directory."""
    resource = resources.files(__package__) / "mappings" / f"{name}.json"
    return parse_mapping(resource.read_text(encoding="utf-8"))


def _parse_rule(target: str, rule: object) -> Rule:
    match rule:
        case str():
            return rule
        case {"total": str(), "within": [str(), *_], **rest} if not rest:
            return GroupTotal(**rule)
        case {"rank": str(), "within": [str(), *_], **rest} if set(rest) <= {
            "descending"
        }:
            return GroupRank(**rule)
    raise MappingError(
        f"The rule for {target!r} is neither SQL text, a total nor a rank"
    )


def has_window_rules(rules: Mapping[str, Rule]) -> bool:
    """Return whether any rule may need group aggregates or ranks, which rescan the input."""
    return any(
        isinstance(rule, (GroupTotal, GroupRank))
        or re.search(r"(?i)\bOVER\b", str(rule))
        for rule in rules.values()
    )


def apply_mapping(
    df: DataFrame, rules: Mapping[str, Rule], per: str | None = None
) -> DataFrame:
    """Apply rules in order, so that each can reference the results of earlier ones.

    A target that matches an existing column (case-insensitively) replaces it in place; a new target
    is appended. Spark collapses the successive projections. With ``per``, each rule is scoped to
    rows with the same input value in that column. Raises ``MappingError`` if a rule cannot be
    resolved, is a bare aggregate that would collapse the rows, or cannot be scoped.
    """
    # No rule overwrites this column. It also makes Spark reject a bare aggregate on any table.
    scope_col = make_unique_column_name([*df.columns, *rules], "_scope")
    df = df.withColumn(scope_col, col(per) if per else lit(True))
    for target, rule in rules.items():
        try:
            if per:
                df = _apply_scoped_rule(df, target, rule, scope_col)
            else:
                df = _apply_rule(df, target, rule)
        except AnalysisException as error:
            reason = error.getMessage().splitlines()[0]
            raise MappingError(
                f"The rule for {target!r} cannot be applied: {reason}"
            ) from error
    return df.drop(scope_col)


def _apply_rule(df: DataFrame, target: str, rule: Rule) -> DataFrame:
    if isinstance(rule, GroupTotal):
        return with_group_total(df, target, expr(rule.total), rule.within)
    if isinstance(rule, GroupRank):
        return with_group_rank(
            df, target, expr(rule.rank), rule.within, rule.descending
        )
    return df.withColumn(target, expr(rule) if isinstance(rule, str) else rule)


def _apply_scoped_rule(
    df: DataFrame, target: str, rule: Rule, scope_col: str
) -> DataFrame:
    """Apply a rule with ``scope_col`` added to all its grouping keys and window partitions."""
    if isinstance(rule, (GroupTotal, GroupRank)):
        return _apply_rule(df, target, replace(rule, within=[scope_col, *rule.within]))
    if isinstance(rule, Column):
        if " OVER (" in str(rule):
            raise MappingError(
                f"Write the window for {target!r} as SQL, so that it can be scoped"
            )
        return _apply_rule(df, target, rule)

    reserved_names = [*df.columns, target]
    subrules = {}

    def rewrite_window(match: re.Match) -> str:
        keys = re.findall(r"\w+", match["total_within"] or match["rank_within"] or "")
        temp_col = make_unique_column_name(reserved_names, f"_part{len(subrules)}")
        if match["total"]:
            subrules[temp_col] = GroupTotal(match["total"], [scope_col, *keys])
            return temp_col
        if match["rank"]:
            subrules[temp_col] = GroupRank(
                match["rank"], [scope_col, *keys], bool(match["descending"])
            )
            return f"int({temp_col})"
        if match["grouping"]:
            return f"OVER (PARTITION BY {scope_col},"
        return match["quoted"] or f"OVER (PARTITION BY {scope_col} "

    sql = _QUOTED_OR_WINDOW.sub(
        rewrite_window, _QUOTED_OR_COMMENT.sub(lambda match: match[1] or " ", rule)
    )
    for name, subrule in subrules.items():
        df = _apply_rule(df, name, subrule)
    return _apply_rule(df, target, sql).drop(*subrules)
