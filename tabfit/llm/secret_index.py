"""Secrets in texts, found through an inverted index of character trigrams.

A rule is a regular expression. Every match must contain the trigrams of one of the fixed strings
that the expression requires, which gives a Boolean trigram query. The index lists, for each of the
queried trigrams, the texts that contain it; intersecting these lists leaves the texts worth running
the expression on. A rule that requires no trigram runs on every text. All of it is column
expressions and joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.staging import stored


@dataclass(frozen=True)
class Rule:
    """``group`` of a match of ``pattern`` (0: all of it) must have ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MASK = "[SECRET]"
_MOST = 64


def _strings(part) -> set[str] | None:
    """All strings that a piece of a parsed expression can match, or None if too many or unbounded."""
    op, value = part
    if op is kinds.LITERAL:
        return {chr(value)}
    if op is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if op is kinds.SUBPATTERN:
        return _joined(map(_strings, value[3]))
    if op is kinds.BRANCH:
        each = [_joined(map(_strings, way)) for way in value[1]]
        return None if None in each else set().union(*each)
    if op is kinds.MAX_REPEAT and value[1] is not kinds.MAXREPEAT and value[1] <= 2:
        once = _joined(map(_strings, value[2]))
        return None if once is None else set().union(*({"".join(p) for p in product(once, repeat=n)} for n in range(value[0], value[1] + 1)))
    return None


def _joined(parts) -> set[str] | None:
    found = {""}
    for strings in parts:
        if strings is None or len(found) * len(strings) > _MOST:
            return None
        found = {a + b for a in found for b in strings}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, of which each match contains at least one set whole.

    An empty list means that the expression requires no trigram.
    """
    best: list[frozenset[str]] = []
    run: set[str] = {""}
    for part in [*parser.parse(pattern), None]:
        longer = _joined([run, _strings(part)]) if part else None
        if longer is not None:
            run = longer
            continue
        sets = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in run}
        least = sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)
        if all(least) and min(map(len, least)) > min(map(len, best), default=0):
            best = least
        run = {""}
    return best


def _index(texts: DataFrame, grams: list[str]) -> DataFrame:
    """Postings ``gram``, ``id``: which texts contain which of ``grams`` in either case."""
    low = texts.select("id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in grams)))
    return low.select("id", F.explode(held).alias("gram"))


def _candidates(postings: DataFrame, query: list[frozenset[str]]) -> DataFrame:
    """Ids of the texts that answer a trigram query."""
    every = sorted(set().union(*query))
    lists = postings.where(F.col("gram").isin(every)).groupBy("id").agg(F.collect_set("gram").alias("grams"))
    answers = [F.size(F.array_intersect("grams", F.array(*map(F.lit, sorted(s))))) == len(s) for s in query]
    met = answers[0]
    for answer in answers[1:]:
        met = met | answer
    return lists.where(met).select("id")


def _matches(text: Column, rule: Rule) -> Column:
    """For each match in order: the length of the text before it, its own length, and whether it counts."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    whole = F.regexp_extract_all(text, pattern, 0)
    group = F.regexp_extract_all(text, pattern, rule.group) if rule.group else whole
    sizes = F.zip_with(whole, group, lambda w, g: F.struct(F.char_length(w).alias("size"), (F.char_length(g) >= rule.least).alias("counts")))
    rows = F.zip_with(gaps, sizes, lambda gap, m: F.struct(gap.alias("gap"), m["size"].alias("size"), m["counts"].alias("counts")))
    return F.filter(rows, lambda r: r["size"].isNotNull())


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col`` and spans, an array of (start, rank, end, kind).

    Offsets count code points, the end is exclusive; spans are sorted by start, then by the rule's
    place in ``rules`` (rank). Matches of one rule never overlap; those of different rules may. A
    null or empty text has none. Repeated rows, and rows without id, are searched each on their own.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    grams = sorted({g for query in queries.values() for s in query for g in s})
    searched = texts
    if grams:
        postings = stored(_index(texts, grams), "trigram-index")
        worth = None
        for rule in rules:
            if queries[rule.kind]:
                own = _candidates(postings, queries[rule.kind]).select("id", F.lit(rule.kind).alias("kind"))
                worth = own if worth is None else worth.union(own)
        by_id = stored(worth.groupBy(F.col("id").alias("candidate")).agg(F.collect_set("kind").alias("kinds")), "secret-candidates")
        same = texts["id"].eqNullSafe(by_id["candidate"])
        searched = texts.join(by_id.hint("shuffle_hash") if by_id.count() > _BROADCAST_ROWS else F.broadcast(by_id), same, "left")
    found = []
    for rule in rules:
        worth_it = F.array_contains("kinds", rule.kind) if queries[rule.kind] else F.col("text").rlike(rule.pattern)
        found.append(F.when(worth_it, _matches(F.col("text"), rule)).alias(rule.kind))
    rows = stored(searched.select(F.monotonically_increasing_id().alias("row"), "id", *found), "secret-matches")

    each = None
    for rank, rule in enumerate(rules):
        own = rows.select("row", F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), F.posexplode(rule.kind).alias("at", "m")).select("row", "rank", "kind", "at", "m.*")
        each = own if each is None else each.union(own)
    so_far = Window.partitionBy("row", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    spans = (
        each.withColumn("end", end)
        .where("counts")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct((F.col("end") - F.col("size")).alias("start"), "rank", "end", "kind"))).alias("spans"))
    )
    return rows.select("row", "id").join(spans, "row", "left").select(F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


#: Candidate lists of up to this many rows (a few MB) are sent to every task; longer ones are joined by shuffle.
_BROADCAST_ROWS = 100_000


def _shown(rule: Rule):
    return lambda whole, group: F.when(F.char_length(group) >= rule.least, F.lit(MASK)).otherwise(whole)


def masked(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``text`` with every match that counts replaced by ``MASK``, rule by rule."""
    for rule in rules:
        pattern = F.lit(rule.pattern)
        whole = F.regexp_extract_all(text, pattern, 0)
        group = F.regexp_extract_all(text, pattern, rule.group) if rule.group else whole
        shown = F.zip_with(whole, group, _shown(rule))
        pieces = F.zip_with(F.split(text, rule.pattern, -1), shown, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit(""))))
        text = F.array_join(pieces, "")
    return text
