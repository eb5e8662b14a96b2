"""Detect leaked credentials using regex rules and proximity matching.

A credential is a secret together with its identifier or endpoint. Some components are recognizable by
format alone. Others, such as short passwords or usernames, are weak matches that are mostly false positives
in isolation. They are reported only if a complementary component is nearby in the same scope: a paragraph
or a section of a configuration file.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.corpus import doc_key, text_or_empty
from starsift.sources.scratch import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of credential component.

    The reported span is the pattern's first capture group, which must end where the full match ends.
    Matches are leftmost and non-overlapping; those whose span is shorter than `shortest` or longer than
    `longest` are then dropped. `cues` is a substring prefilter: text containing none of them cannot match
    and is skipped.
    """

    kind: str
    role: str
    pattern: str
    weak: bool = False
    shortest: int = 1
    longest: int = 2**31 - 1
    cues: tuple[str, ...] = ("",)


def _assignment_pattern(name_pattern: str, value_pattern: str) -> str:
    return rf"""(?i:{name_pattern})["']?\x20*[:=]\x20*["']?({value_pattern})"""


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_SECRET_VALUE = "[A-Za-z0-9+/_.=-]+"
_LOGIN_NAMES = "user(?:_?name)?|login|client_?id|account(?:_?name)?"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*+(?!://)(?::[0-9]+)?"
_MIXED_CASE_KEY = r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{32})(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])([A-Za-z0-9+/]+=*)"
_ASSIGNMENT_OPERATORS = (":", "=")

RULES = (
    Rule(
        "assign",
        SECRET,
        _assignment_pattern(_SECRET_NAMES, _SECRET_VALUE),
        shortest=12,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Rule("access", IDENTIFIER, "(AKIA[A-Z0-9]{14,})", cues=("AKIA",)),
    Rule("hex", SECRET, "([0-9a-f]{16,})"),
    Rule(
        "short",
        SECRET,
        _assignment_pattern(_SECRET_NAMES, _SECRET_VALUE),
        weak=True,
        shortest=4,
        longest=11,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Rule("blob", SECRET, _MIXED_CASE_KEY, weak=True),
    Rule(
        "urlpass", SECRET, r"://[^\s:/@]++:([^\s/@]++)(?=@)", weak=True, cues=("://",)
    ),
    Rule("urluser", IDENTIFIER, r"://([^\s:/@]++)(?=:[^\s/@]++@)", weak=True),
    Rule(
        "login",
        IDENTIFIER,
        _assignment_pattern(_LOGIN_NAMES, "[A-Za-z0-9@_.-]+"),
        weak=True,
        shortest=2,
    ),
    Rule("urlhost", ENDPOINT, rf"://(?:[^\s/@]++@)?({_HOST})", weak=True),
    Rule(
        "host",
        ENDPOINT,
        _assignment_pattern("host(?:name)?|server|endpoint", _HOST),
        weak=True,
        shortest=2,
    ),
)

# Matches a blank line, or the newline before a section header such as [production].
_SCOPE_BREAK = Rule(
    "break", "break", r"(\n)(?=[\x20\t\r]*+(?:\n|\[[^\]\n]++\][\x20\t\r]*+\n))"
)


def find_credentials(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = 200
) -> DataFrame:
    """Return `doc_id` and the credential `spans` for each input row, with spans sorted by start, then rule order.

    Each span has `start` and `end` (zero-based code point offsets, end exclusive), `rule_no`, `kind`, `role`,
    `match_start` (the start of the full regex match, such as the name in an assignment) and `partner_start`
    (the start of the nearest complementary span, or null). Two spans are complementary if exactly one is a
    secret, they share a scope, they do not overlap, and they are at most `reach` characters apart.

    Null and empty texts have no spans. Texts are scanned in full regardless of length. Null IDs and duplicate
    rows are processed normally, empty input returns an empty result, and other columns are ignored.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    candidates = materialize(_find_candidate_spans(docs, [*rules, _SCOPE_BREAK]))
    linked = candidates.join(
        _join_nearest_spans(candidates, reach), ["key", "rule_no", "start"], "left"
    )
    span = F.struct(
        "start", "rule_no", "end", "kind", "role", "match_start", "partner_start"
    )
    findings = linked.filter("NOT weak OR partner_start IS NOT NULL")
    spans_by_doc = findings.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    all_docs = docs.select(doc_key().alias("key")).join(spans_by_doc, "key", "left")
    return all_docs.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _find_candidate_spans(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return all candidate spans with their offsets and scope. Only lengths are shuffled, never text."""
    text = text_or_empty()
    # Weak identifiers and endpoints are only reported near a secret, so skip documents with no other matches.
    prefilter_rules = [
        rule
        for rule in rules
        if rule is not _SCOPE_BREAK and (rule.role == SECRET or not rule.weak)
    ]
    candidate_docs = docs.filter(
        reduce(
            or_, (_matches_rule(text, rule) for rule in prefilter_rules), F.lit(False)
        )
    )
    rule_matches = F.posexplode(
        F.array(*(_match_lengths(text, rule) for rule in rules))
    ).alias("rule_no", "matches")
    matches = (
        candidate_docs.select(doc_key().alias("key"), "text")
        .select("key", rule_matches)
        .select("key", "rule_no", F.posexplode("matches").alias("match_no", "match"))
        .select("key", "rule_no", "match_no", "match.*")
        .filter("whole IS NOT NULL")
        .distinct()
        .repartition("key")
    )
    end = F.sum(F.col("gap") + F.col("whole")).over(
        Window.partitionBy("key", "rule_no").orderBy("match_no")
    )
    fields = ("kind", "role", "weak", "shortest", "longest")
    rule_columns = {
        name: F.lit([getattr(rule, name) for rule in rules])[F.col("rule_no")]
        for name in fields
    }
    offsets = {
        "end": end,
        "start": end - F.col("value"),
        "match_start": end - F.col("whole"),
    }
    spans = matches.withColumns(offsets | rule_columns)
    is_break = F.col("role") == _SCOPE_BREAK.role
    scoped_spans = spans.withColumn(
        "scope", F.count_if(is_break).over(Window.partitionBy("key").orderBy("start"))
    )
    valid_spans = scoped_spans.filter(
        ~is_break & F.expr("value BETWEEN shortest AND longest")
    )
    return valid_spans.select(
        "key", "scope", "rule_no", "kind", "role", "weak", "match_start", "start", "end"
    )


def _matches_rule(text: Column, rule: Rule) -> Column:
    return reduce(or_, (text.contains(cue) for cue in rule.cues)) & text.rlike(
        rule.pattern
    )


def _match_lengths(text: Column, rule: Rule) -> Column:
    """Return the lengths of each match's preceding gap, full text and captured span, used to compute offsets."""
    segments = {
        "gap": F.split(text, rule.pattern),
        "whole": F.regexp_extract_all(text, F.lit(rule.pattern), 0),
        "value": F.regexp_extract_all(text, F.lit(rule.pattern), 1),
    }
    return F.arrays_zip(
        *(
            F.transform(substrings, lambda x: F.length(x)).alias(name)
            for name, substrings in segments.items()
        )
    )


def _join_nearest_spans(spans: DataFrame, max_gap: int) -> DataFrame:
    """Find each span's nearest complementary span using a binned range join.

    Bins are `max_gap` characters wide, so each contains only a few spans.
    """

    def explode_bins(margin: int) -> Column:
        first = F.floor((F.col("start") - margin) / max_gap)
        last = F.floor((F.col("end") + margin) / max_gap)
        return F.explode(F.sequence(first, last)).alias("bin")

    span = F.struct("rule_no", "start", "end")
    secrets = spans.filter(F.col("role") == SECRET).select(
        "key", "scope", span.alias("secret"), explode_bins(max_gap)
    )
    non_secrets = spans.filter(F.col("role") != SECRET).select(
        "key", "scope", span.alias("other"), explode_bins(0)
    )
    gap = F.expr("greatest(secret.start - other.end, other.start - secret.end)")
    pairs = (
        secrets.join(non_secrets, ["key", "scope", "bin"])
        .withColumn("gap", gap)
        .filter(gap.between(0, max_gap))
    )
    symmetric = pairs.selectExpr(
        "key",
        "gap",
        "stack(2, secret, other.start, other, secret.start) AS (part, partner)",
    )
    nearest = F.min(F.struct("gap", "partner"))["partner"].alias("partner_start")
    return (
        symmetric.select("key", "part.*", "gap", "partner")
        .groupBy("key", "rule_no", "start")
        .agg(nearest)
    )
