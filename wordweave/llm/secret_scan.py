"""Secret scans through a trigram index, in DataFrame functions only.

Most texts hold no secret, and a text can match a rule only if it contains the trigrams
that the rule's pattern makes mandatory.  Those trigrams are derived from the pattern as a
Boolean query; intersecting their postings leaves few candidate texts, and only these are
matched against the pattern.  A rule whose pattern has no mandatory trigram scans all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordweave.session import materialize

# Literal alternatives kept while deriving a query, and the largest class written out.
MAX_ALTERNATIVES = 64
MAX_CLASS = 4


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``min_chars`` or more."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# What can stand between the base64 lines of a private key: white space, written-out line
# breaks as in JSON, quotes and marks before quoted lines.
_BREAK = r"""(?:[\t\r\n\x20"'+>#]|\\[nrt])"""
_BASE64 = "[A-Za-z0-9+/]"
# The rest of a private key after its first line: all up to the END line.  Without one, its
# header fields and base64, which is told from words by its length, its padding or by
# filling a line.
_KEY_BODY = (
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"|(?:{_BREAK}*+(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]+)*+"
    rf"(?:{_BREAK}*+(?:{_BASE64}{{20,}}+=*+|{_BASE64}++=++)"
    rf"|\x20*(?:[\r\n]|\\[nr]){_BREAK}*+{_BASE64}++(?![\t\x20]*[^\t\r\n\x20\"'\\]))*+)"
)

#: Assigned passwords and keys, cloud access key ids, long hexadecimal strings, private keys.
RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----" + _KEY_BODY),
)

Clause = list[frozenset[str]]


def trigram_query(pattern: str) -> list[Clause]:
    """Trigrams that any match must contain, in lower case.

    The result is a conjunction of clauses; a clause holds if all trigrams of one of its
    sets occur.  An empty list means that the pattern has no mandatory trigram.
    """
    runs: list[set[str]] = []

    def exact(items) -> set[str] | None:
        """All strings that a piece of pattern matches, if they are few."""
        found = {""}
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                more = {chr(value)}
            elif name == "IN" and len(value) <= MAX_CLASS and all(str(o) == "LITERAL" for o, _ in value):
                more = {chr(c) for _, c in value}
            elif name == "SUBPATTERN":
                more = exact(value[3])
            elif name == "BRANCH":
                branches = [exact(b) for b in value[1]]
                more = None if None in branches else set().union(*branches)
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                more = exact(value[2])
                more = more and more | {""}
            elif name == "MAX_REPEAT" and value[0] == value[1] <= 8:
                more = exact(list(value[2]) * value[0])
            else:
                return None
            if more is None or len(found) * len(more) > MAX_ALTERNATIVES:
                return None
            found = {a + b for a in found for b in more}
        return found

    def visit(items, run: set[str]) -> set[str]:
        """Extend the run of literal text, closing it where the pattern stops being exact."""
        for item in items:
            more = exact([item])
            if more is not None and len(run) * len(more) <= MAX_ALTERNATIVES:
                run = {a + b for a in run for b in more}
                continue
            name, value = str(item[0]), item[1]
            if name == "SUBPATTERN":
                run = visit(value[3], run)
                continue
            if name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] >= 1:
                run = visit(value[2], run)
            runs.append(run)
            run = {""}
        return run

    runs.append(visit(re._parser.parse(pattern), {""}))
    query = []
    for run in runs:
        sets = {frozenset(s.lower()[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if all(sets):
            query.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))
    return query


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(trigram, doc_id)`` for the given lower-case trigrams, ignoring case in the texts."""
    wanted = F.array(*(F.lit(t) for t in trigrams)).cast("array<string>")
    found = F.transform(F.array(F.lower(text_col)), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))[0]
    return docs.select(F.explode(found).alias("trigram"), F.col(id_col).alias("doc_id"))


def candidates(postings: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``(doc_id, rules)``: for each text, the numbers of the rules whose query it meets."""
    found = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))

    def met(query: list[Clause]) -> Column:
        has = lambda group: reduce(Column.__and__, (F.array_contains("trigrams", t) for t in sorted(group)))
        return reduce(Column.__and__, (reduce(Column.__or__, map(has, clause)) for clause in query))

    numbers = [F.when(met(q), F.lit(n)) for n, rule in enumerate(rules) if (q := trigram_query(rule.pattern))]
    return found.select("doc_id", F.array_compact(F.array(*numbers)).alias("rules")).where(F.size("rules") > 0)


def rule_spans(text: Column, number: int, rule: SecretRule) -> Column:
    """Spans of one rule in a text: leftmost matches that do not overlap, in code points.

    The text between the matches and the matches themselves alternate, so adding up their
    lengths gives each match's position.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        keep = F.length(piece["value"]) >= rule.min_chars
        return F.struct(end.alias("at"), F.when(keep, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    spans = F.aggregate(pieces, first, step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def find_secrets(
    docs: DataFrame,
    rules: tuple[SecretRule, ...] = RULES,
    to: str = "secrets",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add the secrets of every whole text: ``array<struct<start, rule, end>>`` in ``to``.

    Spans count code points from 0, ends exclusive, ordered by start, then rule; ``rule`` is
    the rule's place in ``rules``.  Null and empty texts have none.  All rows and columns
    stay, repeated rows included; a column already named ``to`` is replaced.  Rows without
    an id cannot be in the index and are matched against every rule.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for clause in query for group in clause for t in group})
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.drop(to)
    if trigrams:
        index = materialize(trigram_postings(docs, trigrams, id_col, text_col), "trigram-postings")
        hits = candidates(index, rules).select(F.col("doc_id").alias("_hit_id"), F.col("rules").alias("_hit_rules"))
        docs = docs.join(hits, docs[id_col] == hits["_hit_id"], "left")
    found = []
    for number, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        spans = rule_spans(text, number, rule)
        if query:
            listed = F.coalesce(F.array_contains("_hit_rules", number), F.lit(False)) | F.col(id_col).isNull()
            spans = F.when(listed, spans).otherwise(F.array().cast("array<struct<start:int,rule:int,end:int>>"))
        found.append(spans)
    return docs.withColumn(to, F.array_sort(F.concat(*found))).drop("_hit_id", "_hit_rules")


def redact(found: DataFrame, rules: tuple[SecretRule, ...] = RULES, spans_col: str = "secrets", text_col: str = "text") -> DataFrame:
    """Replace every secret in the text by its kind in brackets; overlapping ones by the first."""
    text = F.col(text_col)
    names = F.array(*(F.lit(f"[{rule.kind}]") for rule in rules))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        added = F.concat(done["out"], gap, F.element_at(names, span["rule"] + 1))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], added).otherwise(done["out"]).alias("out"),
        )

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return found.withColumn(text_col, F.when(F.size(spans_col) > 0, F.aggregate(spans_col, first, step, rest)).otherwise(text))
