"""Secret scans: a trigram index decides which texts each rule has to read.

Every rule is a regular expression. From its literal parts follows a Boolean
trigram query: alternatives, each a set of trigrams that a matching text must
hold. Postings are kept for the trigrams that some rule asks for, intersected
per alternative, and only the candidates are searched with the expression. A
rule without a mandatory trigram searches all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcraft.llm.text import let, sums_before


GAP = "\n"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``value`` is the group that must have ``min_length`` characters."""

    kind: str
    pattern: str
    value: int = 0
    min_length: int = 1


RULES = [
    Rule("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"(github_pat|glpat)[_-][A-Za-z0-9_-]{20,}"),
]
BASE_KINDS = ("assign", "access", "hex")


def literal_choices(parsed) -> list[str]:
    """The literal text of every alternative of a parsed expression, with GAP for all other parts."""
    choices = [""]
    for op, arg in parsed:
        if op is syntax.LITERAL:
            parts = [chr(arg)]
        elif op is syntax.SUBPATTERN:
            parts = literal_choices(arg[-1])
        elif op is syntax.BRANCH:
            parts = [text for branch in arg[1] for text in literal_choices(branch)]
        elif op is syntax.MAX_REPEAT and arg[0] >= 1:
            parts = [text + GAP for text in literal_choices(arg[2])]
        else:
            parts = [GAP]
        choices = [before + part for before in choices for part in parts]
    return choices


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of lower-case trigrams, one of which every matching text holds completely.

    An empty list means that some match needs no trigram at all.
    """
    alternatives = [
        {run[i:i + 3] for run in text.lower().split(GAP) for i in range(len(run) - 2)}
        for text in literal_choices(syntax.parse(pattern))
    ]
    return alternatives if all(alternatives) else []


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(_candidate_id, _kinds): the rules with trigrams that each document may match."""
    clauses = [(rule.kind, number, trigram, len(trigrams)) for rule in rules
               for number, trigrams in enumerate(trigram_query(rule.pattern)) for trigram in sorted(trigrams)]
    asked = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, trigram string, needed int")
    trigrams = F.array(*[F.lit(t) for t in sorted({c[2] for c in clauses})])
    held = let(F.lower("text"), lambda text: F.filter(trigrams, lambda t: F.contains(text, t)))
    postings = docs.select(F.col("doc_id").alias("_candidate_id"), F.explode(held).alias("trigram")).distinct()
    return (
        postings.join(F.broadcast(asked), "trigram")
        .groupBy("_candidate_id", "kind", "clause", "needed").count().where("count = needed")
        .groupBy("_candidate_id").agg(F.collect_set("kind").alias("_kinds"))
    )


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches of one rule as (start, order, end, kind), in code points.

    The pieces between the matches give their places.
    """
    pattern = F.lit(rule.pattern)

    def placed(found: Column) -> Column:
        def spans(between: Column) -> Column:
            before = sums_before(F.transform(found, lambda match, i: F.length(between[i]) + F.length(match)))
            return F.zip_with(F.arrays_zip(found.alias("match"), before.alias("before")), F.slice(between, 1, F.size(found)), span)

        return let(F.split(text, rule.pattern, -1), spans)

    def span(found: Column, gap: Column) -> Column:
        start = found["before"] + F.length(gap)
        return F.struct(start.alias("start"), F.lit(order).alias("order"),
                        (start + F.length(found["match"])).alias("end"), F.lit(rule.kind).alias("kind"))

    spans = let(F.regexp_extract_all(text, pattern, F.lit(0)), placed)
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value))
    return let(values, lambda v: F.filter(spans, lambda _, i: F.length(v[i]) >= rule.min_length))


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, order, end, kind), sorted.

    Start and end count code points, end exclusive. Each rule reads its
    candidates only. A null or empty text has no secrets. Rows are searched one
    by one, so rows that share a doc_id, or have none, each get their own spans.
    """
    chosen = docs.join(candidates(docs, rules), F.col("doc_id").eqNullSafe(F.col("_candidate_id")), "left")
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    spans = [
        F.when(F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False)), rule_spans(text, rule, order))
        .otherwise(none) if trigram_query(rule.pattern) else rule_spans(text, rule, order)
        for order, rule in enumerate(rules)
    ]
    return chosen.withColumn("secrets", F.sort_array(F.concat(*spans))).drop("_candidate_id", "_kinds")


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
