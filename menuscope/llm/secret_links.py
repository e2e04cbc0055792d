"""Secret scan: credentials found by their form, and weak parts found by their company.

Four kinds of span count wherever they stand: assignments to a secret-like name
(``assign``), cloud access identifiers (``access``) and long hexadecimal strings
(``hex``), and so does an address with a user and password inside (``login``). Many credentials come in parts that mean little alone: a client
identifier, an unlabelled random string, a service address. A link to a page is none of
these. These weak candidates
are joined within a scope, a paragraph of the text: a secret is reported only when an
identifier or an address stands in the same paragraph, however far away, and those two
only when a secret does.

The join is one pass over the candidates of each paragraph, which learns what parts it
holds. No pairs are formed, and texts without candidates cost one scan.

Defined cases: a NULL or empty text has no spans; repeated rows each get the same
result; positions are code points, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menuscope.llm.common import row_key
from menuscope.sources.tables import read_table

MASK = "[SECRET]"

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_RANDOM = r"A-Za-z0-9+/_=-"
# A random string mixes digits, capitals and small letters, which words and ruled lines don't.
_MIXED = r"(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])"
# Web addresses are passed over as a whole, so no part of one counts as a random string.
_ADDRESS = r"\b[a-zA-Z][a-zA-Z0-9+.-]{1,20}://[^\s\"'<>]++"
# Databases and queues, and web addresses of machines: with a port, or an interface by name.
_SERVICE = r"(?:postgres(?:ql)?|mysql|mongodb|redis|amqps?)://|https?://(?=(?:api|auth|login)[.-]|[^\s/]*/(?:api|oauth)\b|[^\s/:]+:[0-9])"
# Kind, part of a credential, pattern of a match, fewest characters, the group they are counted in.
KINDS = [
    ("assign", "secret", r"(?i)(?:password|passwd|secret|token|api_?key)" + _VALUE, 6, 1),
    ("access", "identifier", r"AKIA[A-Z0-9]+", 20, 0),
    ("hex", "secret", r"[0-9a-f]+", 24, 0),
    ("identifier", "identifier", r"(?i)\b(?:client_?id|account_?id|user_?name|login|user)" + _VALUE, 3, 1),
    ("random", "secret", _ADDRESS + rf"|(?<![{_RANDOM}])({_MIXED}[{_RANDOM}]{{32,}}+)", 32, 1),
    ("endpoint", "endpoint", r"\b(?:" + _SERVICE + r")[^\s\"'<>]+", 10, 0),
    ("login", "secret", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>/:@]+:[^\s\"'<>/@]+@[^\s\"'<>]+", 10, 0),
]
BASE = ["assign", "access", "hex"]
ALONE = [*BASE, "login"]  # kinds that count without company


def _candidates(docs: DataFrame) -> DataFrame:
    """Every match of every kind: ``_key``, kind, part, scope, start, end.

    The text between two matches is what splitting by the pattern leaves, so running
    sums of the lengths give the positions.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def of_kind(name: str, part: str, pattern: str, least: int, group: int) -> Column:
        # A long hexadecimal run is found by its length at once; shorter runs cannot count.
        pattern = r"(?<![0-9a-f])[0-9a-f]{24,}+" if name == "hex" else pattern
        return F.when(
            text.rlike(pattern),
            F.struct(
                F.lit(name).alias("kind"),
                F.lit(part).alias("part"),
                F.lit(least).alias("least"),
                F.arrays_zip(
                    F.split(text, pattern, -1).alias("gap"),
                    F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                    F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                ).alias("pieces"),
            ),
        )

    pieces = (
        docs.select(row_key(docs).alias("_key"), F.explode(F.array_compact(F.array(*[of_kind(*k) for k in KINDS]))).alias("k"))
        .select("_key", "k.kind", "k.part", "k.least", F.posexplode("k.pieces").alias("i", "p"))
        .select(
            "_key", "kind", "part", "i",
            F.length("p.match").alias("n"),
            (F.length("p.gap") + F.coalesce(F.length("p.match"), F.lit(0))).alias("step"),
            (F.size(F.split("p.gap", r"\n\s*\n")) - 1).alias("breaks"),
            (F.length("p.value") >= F.col("least")).alias("counts"),
        )
        .repartition("_key")
        .dropDuplicates(["_key", "kind", "i"])
    )
    so_far = Window.partitionBy("_key", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return (
        pieces.withColumn("end", F.sum("step").over(so_far))
        .withColumn("scope", F.sum("breaks").over(so_far))
        .where("counts")
        .select("_key", "kind", "part", "scope", (F.col("end") - F.col("n")).alias("start"), "end")
    )


def _linked(candidates: DataFrame) -> DataFrame:
    """The kinds that count alone, and the weak candidates with a complementary part in their scope."""
    scope = Window.partitionBy("_key", "scope")
    secret = F.col("part") == "secret"
    found = candidates.withColumn("by_secret", F.max(secret).over(scope)).withColumn("by_other", F.max(~secret).over(scope))
    return found.where(F.col("kind").isin(ALONE) | F.when(secret, F.col("by_other")).otherwise(F.col("by_secret")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per distinct (id, text) with secrets: ``_key`` and its sorted ``_spans``."""
    order = F.array_position(F.lit([k[0] for k in KINDS]), F.col("kind")).cast("int")
    span = F.struct(F.col("start"), order.alias("order"), F.col("end"), F.col("kind"))
    return _linked(_candidates(docs)).groupBy("_key").agg(F.sort_array(F.collect_list(span)).alias("_spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every reported span replaced by a mark. A text without
    secrets, and every other column, stays as it is."""

    def masked(text: Column, spans: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))

        def step(done: Column, s: Column) -> Column:
            fresh = F.concat(done.out, F.array(F.substring(text, (done.at + 1).cast("int"), (s.start - done.at).cast("int")), F.lit(MASK)))
            return F.struct(
                F.greatest(done.at, s.end).alias("at"),
                F.when(s.start >= done.at, fresh).otherwise(done.out).alias("out"),
            )

        def finish(done: Column) -> Column:
            return F.concat(F.array_join(done.out, ""), F.substring(text, (done.at + 1).cast("int"), F.length(text)))

        return F.aggregate(spans, start, step, finish)

    found = find_secrets(docs).withColumnsRenamed({"_key": "_secret_key", "_spans": "_secret_spans"})
    joined = docs.join(found, row_key(docs) == F.col("_secret_key"), "left")
    text = F.when(F.col("_secret_spans").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("_secret_spans")))
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    spans = F.coalesce(F.col("_spans"), F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>"))
    base = F.filter(spans, lambda s: s.kind.isin(BASE))
    keyed = docs.select("doc_id", row_key(docs).alias("_key"))
    return keyed.join(find_secrets(docs), "_key", "left").select(
        "doc_id",
        *[count(k) for k in BASE],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
