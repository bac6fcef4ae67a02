"""Secrets in texts: strong patterns, and weak parts of credentials that stand together.

A password or an access key with a telling form is reported wherever it occurs.
An account name, a short password or a bare key could be anything, so these
candidates are reported only where the parts that complete a credential stand
close by: an identifier with a secret, an endpoint with both.

Texts are read once. Only the positions of candidates are kept, and an interval
join finds the parts around each: texts are cut into stretches as long as the
reach, every stretch knows the first and last place of each part, and a
candidate looks into its own and the neighbouring stretches. Its cost grows with
the candidates, never with their pairs. All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import open_table, stored

REACH = 200
"""Characters between the parts of a credential at most."""

_IS = r"""["']?\x20*[:=]\x20*["']?"""
_NAMED = rf"(?i:password|passwd|secret|token|api_?key){_IS}"
STRONG = {
    "assign": (rf"{_NAMED}([A-Za-z0-9+/_.=-]+)", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
"""Kinds that are reported always: a pattern, and the least length of its group."""
WEAK = {
    "identifier": (rf"(?i:\b(?:user(?:_?name)?|login|account|client_?id|key_?id)){_IS}([A-Za-z0-9@_.+-]+)", 3),
    "secret": (
        rf"(?i:\b(?:pass(?:word|wd|phrase)?|pwd|secret|token|api_?key|private_?key|secret_?key)){_IS}[A-Za-z0-9+/_.=-]{{6,}}"
        r"|(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0),
    "endpoint": (r"(?i:\b(?:https?|ftp|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp))://[^\x20\x09-\x0D\"'<>]+", 0),
}
"""Kinds that are reported only beside their complements."""
_KINDS = STRONG | WEAK
_COVERED = rf"{_NAMED}[A-Za-z0-9+/_.=-]{{12,}}|AKIA[A-Z0-9]{{14,}}|[0-9a-f]{{16,}}"
"""A weak candidate that holds one of these is reported as a strong one."""
_PART = {"assign": "secret", "access": "identifier", **{kind: kind for kind in WEAK}}
_NEEDS = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}
SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def _matches(text: Column, kind: str) -> Column:
    """For each match: the characters since the last one, its own, and whether it counts."""
    pattern, least = _KINDS[kind]
    found = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    value = found(1) if least else found(0)
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found(0).alias("hit"), value.alias("value"))

    def measured(m: Column) -> Column:
        counts = F.char_length(m["value"]) >= least
        if kind in WEAK:
            counts &= ~m["hit"].rlike(_COVERED)
        return F.struct(
            F.lit(kind).alias("kind"), F.char_length(m["gap"]).alias("gap"),
            F.char_length(m["hit"]).alias("length"), counts.alias("counts"),
        )

    none = F.array().cast("array<struct<kind:string,gap:int,length:int,counts:boolean>>")
    return F.when(text.rlike(pattern), F.transform(pairs, measured)).otherwise(none)


def _spans(texts: DataFrame) -> DataFrame:
    """Row, kind, start and end of all matches that count, in characters from the text's start."""
    before = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    matches = [texts.select("row", F.posexplode(kind).alias("at", "m")) for kind in _KINDS]
    every = matches[0]
    for more in matches[1:]:
        every = every.unionAll(more)
    return (
        every.select("row", "at", "m.*").where("length is not null")
        .withColumn("end", F.sum(F.col("gap").cast("long") + F.col("length")).over(before))
        .where("counts").select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def _linked(spans: DataFrame, reach: int) -> DataFrame:
    """Weak candidates that have every part they need within ``reach`` characters."""
    names = lambda table: F.create_map(*[F.lit(x) for pair in table.items() for x in pair])[F.col("kind")]
    stretches = lambda start, end: F.explode(F.sequence(F.floor(start / reach), F.floor(end / reach)))
    begin = F.col("stretch") * reach
    parts = (
        spans.where(F.col("kind").isin(list(_PART)))
        .select("row", names(_PART).alias("part"), "start", "end", stretches(F.col("start"), F.col("end")).alias("stretch"))
        .groupBy(F.col("row").alias("of"), F.col("stretch").alias("in"), "part")
        .agg(F.min(F.greatest("start", begin)).alias("first"), F.max(F.least("end", begin + reach)).alias("last"))
    )
    weak = spans.where(F.col("kind").isin(list(WEAK))).withColumn(
        "stretch", stretches(F.greatest(F.col("start") - reach, F.lit(0)), F.col("end") + reach)
    )
    close = (F.col("first") <= F.col("end") + reach) & (F.col("last") >= F.col("start") - reach)
    needs = F.create_map(*[x for kind, parts in _NEEDS.items() for x in (F.lit(kind), F.array(*map(F.lit, parts)))])
    return (
        weak.join(parts, (F.col("row") == F.col("of")) & (F.col("stretch") == F.col("in")) & close)
        .groupBy("row", "kind", "start", "end").agg(F.collect_set("part").alias("parts"))
        .where(F.size(F.array_except(needs[F.col("kind")], "parts")) == 0).drop("parts")
    )


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: where its secrets begin and end, and their kinds.

    Places count characters from 0, the end is exclusive. Spans are in order of
    their start, then of the kinds as listed. Every row of ``docs`` (doc_id,
    text) gives one row, repeated and null ids too. Null and empty texts have
    no spans.
    """
    text = F.coalesce("text", F.lit(""))
    texts = stored(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), *[_matches(text, k).alias(k) for k in _KINDS]),
        "secret-matches",
    )
    spans = stored(_spans(texts), "secret-spans")
    rank = F.array_position(F.array(*map(F.lit, _KINDS)), F.col("kind")).cast("int")
    reported = spans.where(F.col("kind").isin(list(STRONG))).unionByName(_linked(spans, reach))
    lists = reported.groupBy(F.col("row").alias("of")).agg(
        F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans")
    )
    return texts.select("doc_id", "row").join(lists, F.col("row") == F.col("of"), "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of strong secrets of each document, a digest of their places, and all spans as text."""
    found = find_secrets(open_table(spark, tables_dir, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin(list(STRONG)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in STRONG],
        F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
