"""Secrets in every version of every text, found by scanning each distinct content once.

Contents are named by their SHA-256 (blobs).  A ledger remembers which rule was run, in which
version, over which blob, and what it found.  A scan reads only blobs and rules that the
ledger does not pair yet; findings are joined back to every path that ever held the blob.
All work is done by built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern`, leftmost first and without overlaps, count as secrets when the
    given group of the match has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: A private key from its heading to its END line.  Where that is missing, the key is what follows
#: of header lines, long runs of base64 and one last line of it.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?:\s*+[A-Za-z]++-[A-Za-z]++:[^\n]*+\n)*+"
    r"""(?:[\s\\"'>#*,+]*+[A-Za-z0-9+/]{16,}+={0,2}+)*+"""
    r"""(?:[\s\\"'>#*,+]*+[A-Za-z0-9+/]++={0,2}+(?![^\s"',]))?+)"""
)
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{5,}"),
)
RULES = BASE_RULES + MORE_RULES

LEDGER = "blob string, rules array<string>, spans array<struct<start: int, rank: int, kind: string, end: int>>"


def blob_name(text: Column) -> Column:
    """The name of a content: SHA-256 of its UTF-8 bytes; a null is the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_new_blobs(
    versions: DataFrame, ledger: DataFrame | None = None, text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Ledger rows (see `LEDGER`) for blobs of `versions` and rules that `ledger` lacks.

    Positions count characters from 0, `end` excluded.  A blob without findings gets a row
    too, so that it is not read again.  Appending the result to the ledger completes it.
    """
    blobs = versions.select(blob_name(F.col(text_col)).alias("blob"), F.coalesce(text_col, F.lit("")).alias("text"))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    wanted = F.array(*[F.lit(rule.name) for rule in rules])
    if ledger is not None:
        done = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("done"))
        blobs = blobs.join(done, "blob", "left")
        wanted = F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))
    blobs = blobs.withColumn("rules", wanted).where("size(rules) > 0")

    def matches(rank: int, rule: Rule) -> Column:
        found = F.when(F.array_contains("rules", rule.name), F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)))
        return F.struct(F.lit(rank).alias("rank"), F.coalesce(found, F.array().cast("array<string>")).alias("found"))

    met = blobs.withColumn("met", F.filter(F.array(*[matches(i, r) for i, r in enumerate(rules)]), lambda m: F.size(m["found"]) > 0))
    # What lies between the matches gives their places: both lengths are added up in order.
    gaps = F.coalesce(*[F.when(F.col("rank") == i, F.split("text", r.pattern, -1)) for i, r in enumerate(rules)])
    pieces = (
        met.select("blob", "rules", "text", F.explode_outer("met").alias("m"))
        .select("blob", "rules", "text", "m.rank", "m.found")
        .withColumn("gaps", gaps)
        .select("blob", "rules", "rank", F.posexplode_outer(F.arrays_zip("gaps", "found")).alias("at", "piece"))
        .select("blob", "rules", "rank", "at", F.length("piece.gaps").alias("gap"), F.col("piece.found").alias("found"))
    )
    before = Window.partitionBy("blob", "rank").orderBy("at")
    size = F.coalesce(F.length("found"), F.lit(0))
    secret = F.coalesce(
        *[
            F.when(F.col("rank") == i, F.length(F.regexp_extract("found", r.pattern, r.group)) >= r.least)
            for i, r in enumerate(rules)
        ],
        F.lit(False),
    )
    kind = F.element_at(F.array(*[F.lit(r.kind) for r in rules]), F.col("rank") + 1)
    span = F.struct(
        (F.col("end") - size).cast("int").alias("start"), "rank", kind.alias("kind"), F.col("end").cast("int").alias("end")
    )
    return (
        pieces.withColumn("end", F.sum(F.col("gap") + size).over(before))
        .groupBy("blob", "rules")
        .agg(F.array_sort(F.collect_list(F.when(F.col("found").isNotNull() & secret, span))).alias("spans"))
        .select("blob", "rules", F.col("spans").cast("array<struct<start: int, rank: int, kind: string, end: int>>").alias("spans"))
    )


def update_ledger(
    versions: DataFrame, path: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """The ledger stored at `path`, after scanning the blobs of `versions` and rules that it lacked.

    A folder without a ledger gets one.  What was scanned before, in this run or another, is not
    read again.  Two runs that scan a blob at the same time do no harm.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(path)
    known = spark.read.schema(LEDGER).parquet(path)
    scan_new_blobs(versions, known, text_col, rules).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def findings_by_path(
    versions: DataFrame, ledger: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """`versions` with `secrets` (array of start, rank, kind, end), in order of start and rule,
    in place of any column of that name.  Every row is kept, repeated rows and nulls too.
    What other rules, or other versions of these, once found is left out."""
    current = F.array_intersect("rules", F.array(*[F.lit(rule.name) for rule in rules]))
    valid = F.filter("spans", lambda s: F.exists(current, lambda name: F.substring_index(name, "@", 1) == s["kind"]))
    found = ledger.where("size(spans) > 0").select("blob", valid.alias("spans")).groupBy("blob").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("secrets")
    ).withColumnRenamed("blob", "__blob")
    none = F.array().cast(found.schema["secrets"].dataType)
    versions = versions.drop("secrets")
    return (
        versions.join(found, blob_name(versions[text_col]) == found["__blob"], "left")
        .drop("__blob").withColumn("secrets", F.coalesce("secrets", none))
    )


def span_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with a mark in place of each stretch covered by secrets."""

    # A transform of an array of one value names that value, so that it is worked out once.
    def once(value: Column, use) -> Column:
        return F.transform(F.array(value), use)[0]

    def kept(reached: Column) -> Column:
        starts = F.concat(secrets["start"], F.array(F.length(text)))
        # A secret that begins inside an earlier one only lengthens the stretch.
        return F.zip_with(
            starts, F.concat(F.array(F.lit(0)), reached),
            lambda start, end: F.when(start >= end, F.substring(text, end + 1, start - end)),
        )

    reached = once(secrets["end"], lambda ends: F.transform(ends, lambda _, i: F.array_max(F.slice(ends, 1, i + 1))))
    return F.when(F.size(secrets) > 0, F.array_join(once(reached, kept), mark)).otherwise(text)
