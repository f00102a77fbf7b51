"""Secret scans through a trigram index.

Each rule's regular expression gives a Boolean query of trigrams. An index
lists, for those trigrams alone, the documents that hold them; intersecting
its postings leaves the few documents in which a rule can match, and only
there is the expression run. Rules without a mandatory trigram are run over
every text.

Null texts count as empty and have no secrets. Rows that share an id, or have
none, are scanned each on its own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.membership import attach_few, row_key
from riskloom.llm.trigrams import ANY, Query, trigram_query
from riskloom.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""
    kind: str
    pattern: str
    least: int = 0
    group: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=6, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)
#: Kinds that are recognised by their form alone.
FORMS = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
)

_WORD = 62  # trigrams noted in one number


def _all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def candidates(docs: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """``_id`` and ``_rules``, the numbers of the queries that its trigrams meet."""
    wanted = sorted({t for q in queries for alternative in q for t in alternative})
    low = docs.select("_id", F.lower("_text").alias("_low"))
    held = F.array_compact(F.array(*[F.when(F.contains("_low", F.lit(t)), F.lit(n))
                                     for n, t in enumerate(wanted)]))
    postings = low.select("_id", F.explode(held).alias("_trigram"))
    words = range(-(-len(wanted) // _WORD))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_trigram") % _WORD)
    notes = postings.groupBy("_id").agg(*[
        F.bit_or(F.when(F.floor(F.col("_trigram") / _WORD) == w, bit).otherwise(F.lit(0).cast("long"))).alias(f"_w{w}")
        for w in words])

    def met(query: Query) -> Column:
        def has_all(alternative: frozenset[str]) -> Column:
            places = [wanted.index(t) for t in alternative]
            masks = [(w, sum(1 << p % _WORD for p in places if p // _WORD == w)) for w in words]
            return _all_of([F.col(f"_w{w}").bitwiseAND(F.lit(m)) == m for w, m in masks if m])
        return reduce(lambda a, b: a | b, map(has_all, query))

    rules = F.array_compact(F.array(*[F.when(met(q), F.lit(n)) for n, q in enumerate(queries)]))
    return notes.select("_id", rules.alias("_rules")).where(F.size("_rules") > 0)


def _spans(rule: Rule, number: int) -> Column:
    """All matches of ``rule`` in ``_text``, as start, number of the kind, kind and end."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all("_text", pattern, F.lit(0))
    measured = F.regexp_extract_all("_text", pattern, F.lit(rule.group))
    between = F.slice(F.split("_text", rule.pattern), 1, F.size(found))
    steps = F.zip_with(between, found, lambda gap, m: F.length(gap) + F.length(m))
    ends = F.aggregate(steps, F.array(F.lit(0)), lambda ends, step: F.concat(
        ends, F.array(F.element_at(ends, -1) + step)))
    made = F.zip_with(F.slice(ends, 2, F.size(found)), F.zip_with(
        found, measured, lambda m, part: F.struct(F.length(m).alias("size"), F.length(part).alias("part"))),
        lambda end, m: F.struct((end - m["size"]).alias("start"), F.lit(number).alias("number"),
                                F.lit(rule.kind).alias("kind"), end.alias("end"), m["part"].alias("part")))
    return F.filter(made, lambda s: s["part"] >= rule.least)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: Sequence[Rule] = RULES + FORMS) -> DataFrame:
    """``id_col`` and ``spans`` of every row: ``kind, start, end`` in order of start and rule.

    Positions count code points; ``end`` is exclusive.
    """
    docs = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    asked = [(n, trigram_query(r.pattern)) for n, r in enumerate(rules)]
    indexed = [(n, q) for n, q in asked if q != ANY]
    if indexed:
        ensure_checkpoint_dir(docs.sparkSession)
        # Stored, as the join below looks at them twice.
        docs = attach_few(docs, "_id", candidates(docs, [q for _, q in indexed]).checkpoint())
    place = {n: k for k, (n, _) in enumerate(indexed)}
    found = []
    for n, rule in enumerate(rules):
        here = F.col("_text").rlike(rule.pattern)
        if n in place:
            here = F.coalesce(F.array_contains("_rules", place[n]), F.lit(False)) & here
        found.append(F.coalesce(F.when(here, _spans(rule, n)), F.array()))
    spans = F.transform(F.sort_array(F.concat(*found)), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return docs.select(F.col("_id.id").alias(id_col), spans.alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    kinds = [r.kind for r in RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(listed(of(*kinds)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
