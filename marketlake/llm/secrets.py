"""Secret scanning with a ledger of scanned texts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import new_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a Java pattern, the group that holds the secret, and the fewest characters it must have.

    Matches are leftmost and don't overlap; one with a shorter secret is dropped after matching. Raise ``version``
    with every change, so that texts seen before are scanned again for this kind.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A maximal run: the same spans as all runs of these characters, cut to 24 or more.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,15}://[^\s:/@]*:([^\s:/@]{3,})@", 1, 3, version=2),
)
RULES = BASE_RULES + MORE_RULES

SCANNED = "blob binary, rules array<string>"
FINDINGS = "blob binary, rule string, kind string, start long, end long"


def _blob(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _matches(text: Column, rule: Rule) -> Column:
    """Per match, in order: the characters before it since the last match, its length and its secret's length."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("length"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("secret"))
    return F.struct(F.lit(rule.key).alias("rule"), F.lit(rule.kind).alias("kind"), F.lit(rule.least).alias("least"),
                    found.alias("found"))


def scan_texts(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of the secrets in each text of (blob, text, seen), leaving out the rules whose keys ``seen`` holds."""
    hits = F.array(*[F.when(~F.array_contains("seen", r.key) & F.col("text").rlike(r.pattern), _matches(F.col("text"), r))
                     for r in rules])
    kinds = blobs.select("blob", F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("hit"))
    matches = kinds.select("blob", "hit.rule", "hit.kind", "hit.least", F.posexplode("hit.found").alias("n", "match"))
    matches = matches.where(F.col("match.length").isNotNull())
    so_far = Window.partitionBy("blob", "rule").orderBy("n")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(so_far)
    return matches.withColumn("end", end.cast("long")).where("match.secret >= least").select(
        "blob", "rule", "kind", (F.col("end") - F.col("match.length")).alias("start"), "end")


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> None:
    """Scan every text that the ledger hasn't seen under the current rule versions, and add the results to it.

    The ledger is a folder of two tables: ``findings`` and ``scanned`` (the rules that each text went through). A text
    is known by its SHA-256, however many documents, paths or versions hold it; it is reduced to one copy per partition
    before it moves. Findings are written first: after a stop in between, the texts are scanned again, and readers
    drop the repeated spans.
    """
    spark = docs.sparkSession
    for table, schema in (("findings", FINDINGS), ("scanned", SCANNED)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{ledger}/{table}")
    scanned = spark.read.schema(SCANNED).parquet(f"{ledger}/scanned")
    seen = scanned.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(_blob(text).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    current = F.array(*[F.lit(r.key) for r in rules])
    new = (texts.join(seen, "blob", "left")
           .withColumn("seen", F.coalesce("seen", F.expr("cast(array() as array<string>)")))
           .where(F.size(F.array_except(current, F.col("seen"))) > 0))
    scan_texts(new, rules).write.mode("append").parquet(f"{ledger}/findings")
    new.select("blob", current.alias("rules")).write.mode("append").parquet(f"{ledger}/scanned")


def find_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The secrets in every document: doc_id and ``spans``, an array of (start, place, kind, end).

    Offsets are in code points, ``end`` exclusive; spans are sorted by start, then by the place of their kind in
    ``rules``. ``ledger`` is the folder that remembers scanned texts between runs; without one, a new ledger serves
    this run alone. One row comes back per input row, repeated rows included; a null text counts as empty, a document
    without secrets has an empty array, and other columns are ignored.
    """
    spark = docs.sparkSession
    ledger = ledger or new_folder(spark, "ledger")
    update_ledger(docs, ledger, rules, text_col)
    places = F.create_map(*[x for n, r in enumerate(rules) for x in (F.lit(r.key), F.lit(n))])
    findings = (spark.read.schema(FINDINGS).parquet(f"{ledger}/findings")
                .where(F.col("rule").isin([r.key for r in rules]))
                .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("start", places[F.col("rule")].alias("place"), "kind",
                                                                        "end"))).alias("spans")))
    paths = docs.select(F.col(id_col).alias("doc_id"), _blob(F.coalesce(F.col(text_col), F.lit(""))).alias("blob"))
    none = F.expr("cast(array() as array<struct<start:bigint,place:int,kind:string,end:bigint>>)")
    return paths.join(findings, "blob", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
