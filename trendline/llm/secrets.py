"""Secret scanning behind a trigram index.

Running every rule over every text is wasteful when most rules can only match
texts that hold certain letters. Each rule's expression yields a Boolean
trigram query (for example: ``tok`` and ``oke`` and ``ken``). The index lists
the documents of each trigram that some query asks for; intersecting those
postings gives each rule its candidates, and only they are matched in full. A
rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm.text import bound, lower_ascii, text_or_empty
from trendline.sources.tables import table_path

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
#: Matches are located in blocks of this many, as adding to an array copies it.
BLOCK = 128


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``value_group`` must hold at least ``min_value`` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    min_value: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         value_group=2, min_value=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Further published credential formats.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{5,}"),
    Rule("pem", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES

#: A trigram query: alternatives, each a set of trigrams that must all occur.
Query = frozenset[frozenset[str]]
ANY_TEXT: Query = frozenset([frozenset()])
MOST_STRINGS = 64


def _of_strings(strings: set[str]) -> Query:
    return frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings)


def _both(a: Query, b: Query) -> Query:
    return frozenset(x | y for x, y in product(a, b))


def _read(parts) -> tuple[set[str] | None, Query]:
    """The strings a part of an expression can match, if they are few, and its query."""
    strings, query = {""}, ANY_TEXT
    for kind, value in parts:
        own: set[str] | None = None
        needs = ANY_TEXT
        if kind is op.LITERAL:
            own = {chr(value).lower()}
        elif kind is op.SUBPATTERN:
            own, needs = _read(value[-1])
        elif kind is op.BRANCH:
            read = [_read(branch) for branch in value[1]]
            if all(s is not None for s, _ in read):
                own = set().union(*(s for s, _ in read))
            else:
                needs = frozenset().union(*(q if s is None else _of_strings(s) for s, q in read))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, body = value
            inner, inner_needs = _read(body)
            if (least, most) == (0, 1) and inner is not None:
                own = inner | {""}
            elif least:
                needs = inner_needs if inner is None else _of_strings(inner)
        if own is not None and len(strings) * len(own) <= MOST_STRINGS:
            strings = {a + b for a, b in product(strings, own)}
        else:
            query = _both(_both(query, _of_strings(strings)), needs if own is None else _of_strings(own))
            strings = {""}
            continue
    if query == ANY_TEXT and strings != {""}:
        exact = all(k in (op.LITERAL, op.SUBPATTERN, op.BRANCH, op.MAX_REPEAT) for k, _ in parts)
        if exact and "" not in strings:
            return strings, query
    return None, _both(query, _of_strings(strings))


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every text matching ``pattern`` must hold."""
    strings, query = _read(_parser.parse(pattern))
    query = query if strings is None else _of_strings(strings)
    return ANY_TEXT if frozenset() in query else query


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The index: one row (``trigram``, ``id_col``) per listed trigram and text that holds it in any case.

    A text that holds none has one row with a NULL trigram.
    """
    held = bound(lower_ascii(text_or_empty(text)),
                 lambda low: F.filter(F.array(*map(F.lit, trigrams)), lambda gram: F.contains(low, gram)))
    return docs.select(id_col, F.explode_outer(held).alias("trigram"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...], id_col: str = "doc_id") -> DataFrame:
    """Intersect postings: the ids with the kinds of the rules whose trigram query they satisfy."""
    held = postings.groupBy(id_col).agg(F.collect_set("trigram").alias("_held"))
    kinds = []
    for rule in rules:
        met = F.lit(False)
        for grams in sorted(map(sorted, trigram_query(rule.pattern))):
            met = met | (F.size(F.array_except(F.array(*map(F.lit, grams)), F.col("_held"))) == 0)
        kinds.append(F.when(met, F.lit(rule.kind)))
    return (held.select(F.col(id_col).alias("_id"), F.array_compact(F.array(*kinds)).alias("_kinds"))
            .filter(F.size("_kinds") > 0))


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule, leftmost and non-overlapping, in code points with exclusive ends.

    Positions follow from the lengths of the matches and of the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    none = F.array().cast(SPANS)

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["between"])
        end = begin + F.length(pair["found"])
        value = F.length(F.regexp_extract(pair["found"], rule.pattern, rule.value_group))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(value >= rule.min_value, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    def located(pairs: Column) -> Column:
        def block(state: Column, first: Column) -> Column:
            own = F.aggregate(F.slice(pairs, first, F.lit(BLOCK)), F.struct(state["at"].alias("at"), none.alias("spans")), step)
            return bound(own, lambda o: F.struct(o["at"].alias("at"), F.concat(state["blocks"], F.array(o["spans"])).alias("blocks")))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(BLOCK))
        return F.aggregate(firsts, start, block, lambda s: F.flatten(s["blocks"]))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)),
                       lambda a, b: F.struct(a.alias("found"), b.alias("between")))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), bound(pairs, located)).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of (start, rank, end, kind), by start and then by rule order.

    Every row keeps its place in the result. NULL and empty texts hold no
    secrets. Rows that share an id share their candidates, never their spans;
    rows with a NULL id are always matched in full. An existing column
    ``secrets`` is replaced.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = tuple(rule for rule in rules if queries[rule.kind] != ANY_TEXT)
    trigrams = sorted({gram for rule in indexed for grams in queries[rule.kind] for gram in grams})
    docs = docs.drop("secrets")
    names = docs.columns
    if indexed:
        chosen = candidates(trigram_postings(docs, trigrams, id_col, text), indexed, id_col)
        docs = docs.join(chosen, F.col(id_col) == F.col("_id"), "left")
    else:
        docs = docs.withColumn("_kinds", F.array().cast("array<string>"))
    content = text_or_empty(text)
    found = []
    for rank, rule in enumerate(rules):
        spans = _matches(content, rule, rank)
        if rule in indexed:
            asked = F.coalesce(F.array_contains("_kinds", rule.kind), F.col(id_col).isNull())
            spans = F.when(asked, spans).otherwise(F.array().cast(SPANS))
        found.append(spans)
    return docs.select(*names, F.sort_array(F.concat(*found)).alias("secrets"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")
    ranks = F.transform("secrets", lambda s: s["rank"])
    counts = [(F.size("secrets") - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{rule.kind}")
              for rank, rule in enumerate(BASE_RULES)]
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
