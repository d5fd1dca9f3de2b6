"""Passwords, keys and tokens in texts, found through an inverted index of trigrams.

A rule is a regular expression.  Most expressions can only match where certain three-letter
sequences occur: ``AKIA[A-Z0-9]+`` needs ``aki`` and ``kia``.  These requirements are derived from
the expression as alternatives, each a set of trigrams.  The index lists, for every trigram
that some rule requires, the documents that contain it; intersecting these lists gives each
rule's candidates, and only those are searched with the expression.  Rules without
required trigrams, such as long hexadecimal numbers, search every text.

Everything runs as SQL functions inside Spark.  Spans count code points.

Defined results: null and empty texts have no secrets; documents with the same id and text are
indexed once and all searched; documents whose ids are null are told apart by their texts.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.storage import stored

SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"
MOST_STRINGS = 64  # alternatives that a required part of an expression may have


class Rule(NamedTuple):
    """A kind of secret: its expression and, if only part of the match must be long, that group and its least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    ignore_case: bool = False


RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
]


# --------------------------------------------------------- required trigrams

def _strings(item: tuple) -> list[str] | None:
    """All strings that one part of an expression can match, or None if they are many."""
    kind, value = item
    if kind is op.LITERAL:
        return [chr(value)]
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return [chr(v) for _, v in value]
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        return None if None in found else [s for strings in found for s in strings]
    if kind is op.MAX_REPEAT and value[1] is not op.MAXREPEAT and value[1] <= 8:
        once = _sequence(value[2])
        if once is not None and len(once) ** value[1] <= MOST_STRINGS:
            return ["".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)]
    return None


def _sequence(items) -> list[str] | None:
    strings = [""]
    for item in items:
        more = _strings(item)
        if more is None or len(strings) * len(more) > MOST_STRINGS:
            return None
        strings = [a + b for a in strings for b in more]
    return strings


def required_trigrams(pattern: str) -> list[set[str]]:
    """Alternatives of lower-case trigrams: a text that matches holds all trigrams of at least one; none: no requirement.

    Of the parts of the expression that must match one of a few strings, the one whose strings have most
    trigrams is taken.
    """
    runs, run = [], [""]
    for item in _parser.parse(pattern):
        more = _strings(item)
        if more is None or len(run) * len(more) > MOST_STRINGS:
            runs.append(run)
            run = [""] if more is None else more
        else:
            run = [a + b for a in run for b in more]
    best: list[set[str]] = []
    for run in [*runs, run]:
        sets = [{s.lower()[i:i + 3] for i in range(len(s) - 2)} for s in run]
        if all(sets) and (not best or min(map(len, sets)) > min(map(len, best))):
            best = sets
    return [a for i, a in enumerate(best) if a not in best[:i] and not any(b < a for b in best)]


# ---------------------------------------------------------------------- index

def _key(id_column: str, text_column: str) -> Column:
    return F.xxhash64(F.col(id_column).cast("string"), F.col(text_column))


def trigram_index(docs: DataFrame, trigrams: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(trigram, doc): the posting lists of ``trigrams``, case ignored; ``doc`` is a hash of id and text."""
    low = docs.select(_key(id_column, text_column).alias("doc"), F.lower(text_column).alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select(F.explode(held).alias("trigram"), "doc").distinct()


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """(doc, kinds): for each document the rules for which it is in the intersection of some alternative's lists."""
    needed = [F.struct(F.lit(r.kind).alias("kind"), F.lit(i).alias("alternative"), F.lit(t).alias("trigram"),
                       F.lit(len(alternative)).alias("n"))
              for r in rules for i, alternative in enumerate(required_trigrams(r.pattern)) for t in sorted(alternative)]
    wanted = index.sparkSession.range(1).select(F.inline(F.array(*needed)))
    lists = index.join(F.broadcast(wanted), "trigram").groupBy("doc", "kind", "alternative")
    both = lists.agg((F.count(F.lit(1)) == F.max("n")).alias("all")).filter("all")
    return both.groupBy("doc").agg(F.collect_set("kind").alias("kinds"))


# --------------------------------------------------------------------- search

def _spans(text: Column, rule: Rule, order: int) -> Column:
    """(start, order, kind, end) of the rule's matches, leftmost first and not overlapping.

    Each match of the longer expression begins where the last one ended, so its first group is the
    gap before the secret, and the lengths of gaps and secrets add up to positions.
    """
    whole = ("(?i)" if rule.ignore_case else "") + r"\G((?s:.*?))(" + rule.pattern + ")"
    parts = [F.regexp_extract_all(text, F.lit(whole), F.lit(g)) for g in (1, 2, 2 + rule.group)]
    lengths = F.transform(F.arrays_zip(*parts), lambda m: F.struct(
        *[F.length(m[str(i)]).alias(name) for i, name in enumerate(("gap", "secret", "value"))]))
    none = F.array().cast(SPANS)

    def place(seen: Column, m: Column) -> Column:
        start = seen["end"] + m["gap"]
        end = start + m["secret"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("end"), F.when(m["value"] >= rule.least, F.concat(seen["spans"], F.array(span)))
                        .otherwise(seen["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("end"), none.alias("spans"))
    return F.aggregate(lengths, start, place, lambda seen: seen["spans"])


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Every document's id and its ``spans``, an array of (start, order, kind, end) by start, then order of the rules."""
    rules = RULES if rules is None else rules
    required = {r.kind: required_trigrams(r.pattern) for r in rules}
    trigrams = sorted({t for alternatives in required.values() for a in alternatives for t in a})
    index = stored(trigram_index(docs, trigrams, id_column, text_column).sortWithinPartitions("trigram", "doc"), "trigrams")
    texts = docs.select(F.col(id_column), F.coalesce(text_column, F.lit("")).alias("text"),
                        _key(id_column, text_column).alias("doc"))
    known = texts.join(candidates(index, rules), "doc", "left")
    none = F.array().cast(SPANS)
    found = [F.when(F.array_contains("kinds", r.kind) if required[r.kind] else F.lit(True),
                    _spans(F.col("text"), r, i)).otherwise(none) for i, r in enumerate(rules)]
    return known.select(id_column, F.array_sort(F.concat(*found)).alias("spans"))


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
