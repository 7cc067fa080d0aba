"""Secret scans: a trigram index narrows the texts, regular expressions decide.

Each rule's pattern is turned into a Boolean query over trigrams.  The index
lists, for every trigram that some rule asks about, the documents holding it.
Intersecting these postings leaves few candidates per rule, and only they are
read by the rule's expression.  A rule that demands no trigram reads all texts.
Everything runs on built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterspark.llm.common import table
from shelterspark.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    any_case: bool = False


# A private key: all from its header to its end line or, if that is missing, the lines of base64 after the header.
# Line breaks may be escaped, and a key may stand on one line.  Nothing is tried twice, which keeps long texts cheap.
LINE_BREAK = r"[\x20\t]*+(?:[\r\n]|\\[nr])(?:\s|\\[nr])*+"
KEY_LINE = r"(?:(?:proc-type|Proc-Type|dek-info|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\\\"']|$)))"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:-?[^-])*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{LINE_BREAK}{KEY_LINE}|\s*+[A-Za-z0-9+/=]{{40,}}+)*+)"
)

RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12, group=2, any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("private_key", PRIVATE_KEY, 0),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]+", 24),
)
MARKER = "[secret]"
# Spans that are worked on together.
BLOCK = 256


def asked_trigrams(rules: tuple[Rule, ...]) -> list[str]:
    return sorted({t for r in rules for clause in trigram_query(r.pattern) for option in clause for t in option})


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``(trigram, doc_id)`` for each of ``trigrams`` in the lower-cased texts."""
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    found = F.array_compact(F.array(*(F.when(F.col("text").contains(t), F.lit(t)) for t in trigrams)))
    return lowered.select("doc_id", F.explode(found).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id`` and ``kinds``, the rules whose trigram query the document meets."""
    number = {t: i for i, t in enumerate(asked_trigrams(rules))}
    groups = [range(i, i + 63) for i in range(0, len(number), 63)]

    def holds(option: frozenset[str]) -> Column:
        masks: dict[int, int] = {}
        for t in option:
            masks[number[t] // 63] = masks.get(number[t] // 63, 0) | 1 << number[t] % 63
        return reduce(and_, (F.col(f"held{g}").bitwiseAND(F.lit(m)) == m for g, m in masks.items()))

    def meets(rule: Rule) -> Column:
        return reduce(and_, (reduce(or_, map(holds, clause)) for clause in trigram_query(rule.pattern)))

    bits = F.create_map(*(F.lit(x) for t, i in number.items() for x in (t, i)))[F.col("trigram")]
    held = postings.withColumn("bit", bits).groupBy("doc_id").agg(*(
        F.bit_or(F.when(F.col("bit").between(g[0], g[-1]), F.expr(f"shiftleft(1L, bit - {g[0]})")).otherwise(F.lit(0).cast("long"))).alias(f"held{i}")
        for i, g in enumerate(groups)
    ))
    kinds = F.array_compact(F.array(*(F.when(meets(r), F.lit(r.kind)) for r in rules if trigram_query(r.pattern))))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items.

    Building an array item by item copies it each time, so long ones are built block by block.
    """
    cut = lambda every: F.transform(F.sequence(F.lit(0), F.size(every), F.lit(BLOCK)), lambda at: F.slice(every, at + 1, BLOCK))
    # An array of one, so that the items are worked out once and not for every block.
    return F.transform(F.array(items), cut)[0]


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans of one rule: its matches from left to right, then the length test.

    ``\\G`` ties every match to the end of the one before, so the text between
    them is read once.
    """
    pattern = rf"\G((?s:.*?))({'(?i)' * rule.any_case}{rule.pattern})"
    lengths = lambda group: F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)), F.length)
    pieces = F.arrays_zip(lengths(1).alias("before"), lengths(2).alias("match"), lengths(2 + rule.group).alias("value"))
    no_spans = F.array().cast(SPANS)

    def add(state: Column, piece: Column) -> Column:
        start = state.at + piece.before
        end = start + piece.match
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(piece.value >= rule.min_length, F.concat(state.spans, F.array(span))).otherwise(state.spans)
        return F.struct(end.alias("at"), spans.alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        start = F.struct(F.coalesce(F.get(done, F.size(done) - 1).at, F.lit(0)).alias("at"), no_spans.alias("spans"))
        return F.concat(done, F.array(F.aggregate(block, start, add)))

    nothing = F.array().cast(f"array<struct<at:int,spans:{SPANS}>>")
    return F.aggregate(_in_blocks(pieces), nothing, add_block, lambda done: F.flatten(F.transform(done, lambda b: b.spans)))


SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, into: str = "secrets") -> DataFrame:
    """``docs`` with one more column, ``into``: spans sorted by start and rule.

    Positions count code points, with the end exclusive.  A NULL text has no
    spans.  Rows that share a ``doc_id`` share their candidate rules and are
    then each judged by their own text.  An input column named ``into`` is replaced.
    """
    found = candidates(trigram_postings(docs.select("doc_id", "text"), asked_trigrams(rules)), rules)
    found = found.select(F.col("doc_id").alias("_candidate"), F.col("kinds").alias("_kinds"))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")

    def spans(order: int, rule: Rule) -> Column:
        worth = F.array_contains("_kinds", rule.kind) if trigram_query(rule.pattern) else F.col("text").isNotNull()
        return F.when(worth, _matches(F.col("text"), rule, order)).otherwise(F.array().cast(SPANS))

    every = F.array_sort(F.concat(*(spans(i, r) for i, r in enumerate(rules))))
    return joined.withColumn(into, every).drop("_candidate", "_kinds")


def redacted(text: Column, spans: Column, marker: str = MARKER) -> Column:
    """``text`` with every stretch covered by ``spans`` replaced by ``marker``.

    Finding a position takes longer the further back it lies, so each block of spans is cut
    out of its own stretch of the text, which opens at ``offset``.
    """

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(state.part, state.at - state.offset + 1, span.start - state.at)
        pieces = F.when(span.start >= state.at, F.concat(state.pieces, F.array(F.concat(before, F.lit(marker))))).otherwise(state.pieces)
        return F.struct(F.greatest(state.at, span.end).alias("at"), state.offset.alias("offset"), state.part.alias("part"), pieces.alias("pieces"))

    def cut_block(done: Column, block: Column) -> Column:
        at = F.coalesce(F.get(done, F.size(done) - 1).at, F.lit(0))
        part = F.substring(text, at + 1, F.array_max(F.transform(block, lambda span: span.end)) - at)
        start = F.struct(at.alias("at"), at.alias("offset"), part.alias("part"), F.array().cast("array<string>").alias("pieces"))
        end = lambda state: F.struct(state.at.alias("at"), F.array_join(state.pieces, "").alias("text"))
        return F.when(F.size(block) > 0, F.concat(done, F.array(F.aggregate(block, start, cut, end)))).otherwise(done)

    def rest(done: Column) -> Column:
        return F.concat(F.array_join(F.transform(done, lambda b: b.text), ""), F.substring(text, F.get(done, F.size(done) - 1).at + 1, F.length(text)))

    nothing = F.array().cast("array<struct<at:int,text:string>>")
    return F.when(F.size(spans) > 0, F.aggregate(_in_blocks(spans), nothing, cut_block, rest)).otherwise(text)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts of the three basic kinds, their digest, and all spans."""
    found = with_secrets(table(spark, tables, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    label = lambda s: F.concat_ws(":", s.kind, s.start, s.end)
    listed = lambda spans: F.array_join(F.transform(spans, label), ",")
    kinds = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(F.filter("secrets", lambda s: s.kind.isin(*kinds))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
