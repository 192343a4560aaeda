"""Personal data in texts: fixed patterns, plus look-alikes chosen by gradient-boosted trees.

Generators with high recall propose spans that may overlap. Boosted trees judge them by format and
context. They learn from spans that the fixed patterns confirm, without seeing the checks that
confirmed them (checksum, plus sign, exact separators), so they also know the same data written
otherwise. A threshold for each kind selects what is added. It is calibrated on all candidates that the
trees did not learn from and whose truth is known: those that a fixed pattern confirms, and those that
cannot be what they look like, such as version numbers and numbers with a wrong checksum.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.columns import row_key
from ledgerlake.llm.spans import matches, placed
from ledgerlake.session import run_folder

KINDS = ("email", "ip", "card", "phone")
#: The fixed patterns. Possessive repeats and look-behinds find the same text as plain repeats
#: would, without trying every later start in a long run again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators: wider forms of the same data.
WIDE_PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+\s?(?:@|\(at\)|\[at\])\s?[\w-]{1,63}+(?:\s?(?:\.|\(dot\)|\[dot\])\s?[\w-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:\s?[.,]\s?[0-9]{1,3}+){3}+",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20./_-]?[0-9]){8,15}+(?![0-9])",
    "phone": r"(?<![0-9])\(?[0-9]{2,4}\)?(?:[\x20./-]{0,2}[0-9]{2,4}){2,4}+(?![0-9])",
}
#: A text without any of these has nothing to find.
GATE = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]\s?[.,]\s?[0-9]", "card": r"[0-9](?:[\x20./_-]?[0-9]){11}", "phone": r"[0-9](?:[()\x20./-]{0,3}[0-9]){5}"}
_HINTS = {
    "email": r"(?i)mail|contact|write", "ip": r"(?i)\bip\b|address|host|server|login",
    "card": r"(?i)card|visa|master|credit|debit|pay", "phone": r"(?i)tel|phone|call|fax|mobile|cell",
}
#: Candidates of each kind that the trees learn from, at most about. The thresholds are calibrated on all others.
SAMPLE = 20_000
PRECISION = 0.98
#: The least share of confirmed candidates among those that the trees can't tell apart from an added one.
LIKELY = 0.25
#: Confirmed and other candidates that must be there before trees are grown.
LEAST = 30
_FEATURES = ("kind_no", "size", "digits", "letters", "signs", "groups", "first_digit", "glued", "assigned", "hinted")


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, characters, ""))


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    turned = F.reverse(digits)
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(turned, i, F.lit(1)).cast("int") * (2 - i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _confirmed(kind: Column, match: Column) -> Column:
    """The checks behind the fixed patterns."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    small = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    octets = small + "".join(r"\." + small[1:] for _ in range(3)) + "$"
    return (F.when(kind == "email", True).when(kind == "ip", match.rlike(octets))
            .when(kind == "card", F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False))
            .otherwise(F.length(digits).between(9, 15)))


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of the fixed patterns that pass their checks (base) and of the generators.

    One row for each span of each different (id, text): key, kind, base, start, end (exclusive; in
    characters), match, and before and after, some characters of context.
    """
    body = F.col("text")
    rows = docs.select(row_key(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("key"), F.col(f"`{text}`").alias("text"))
    searches = []
    for kind in KINDS:
        for base, pattern in ((True, PATTERNS[kind]), (False, WIDE_PATTERNS[kind])):
            opened = body.contains("@") if kind == "email" and base else body.contains("+") if kind == "phone" and base else body.rlike(GATE[kind])
            found = F.when(opened & body.rlike(pattern), matches(body, F.lit(pattern), context=24))
            searches.append(F.struct(F.lit(kind).alias("kind"), F.lit(base).alias("base"), found.alias("found")))
    tried = rows.where(body.rlike(r"[0-9@]|[(\[]at[)\]]")).select("key", F.array(*searches).alias("searches"))
    tried = tried.select("key", F.explode_outer("searches").alias("search")).select("key", "search.*").where("found is not null")
    spots = placed(tried.dropDuplicates(["key", "kind", "base"]), ["key", "kind", "base"])
    return spots.where(~F.col("base") | _confirmed(F.col("kind"), F.col("match")))


def _described(spots: DataFrame) -> DataFrame:
    """Candidates with their features, label (1 where a confirmed span of the same kind overlaps them) and
    wrong: whether they fail the checks of their kind, however they are written."""
    order = W.partitionBy("key", "kind").orderBy("start", F.desc("base"), "end")
    before = F.max(F.when(F.col("base"), F.col("end"))).over(order.rowsBetween(W.unboundedPreceding, -1))
    after = F.min(F.when(F.col("base"), F.col("start"))).over(order.rowsBetween(1, W.unboundedFollowing))
    overlaps = (F.coalesce(before, F.lit(-1)) > F.col("start")) | (F.coalesce(after, F.lit(2**31 - 1)) < F.col("end"))
    match, kind = F.col("match"), F.col("kind")
    hinted = F.lit(False)
    for name, words in _HINTS.items():
        hinted = hinted | ((kind == name) & F.col("before").rlike(words))
    features = {
        "kind_no": F.array_position(F.array(*[F.lit(k) for k in KINDS]), kind), "size": F.length(match), "digits": _count(match, "[0-9]"),
        "letters": _count(match, r"\p{L}"), "signs": _count(match, r"[^0-9\p{L}]"), "groups": F.size(F.split(match, "[^0-9]+")),
        "first_digit": F.coalesce(F.expr("try_cast(regexp_extract(match, '[0-9]', 0) as int)"), F.lit(-1)),
        "glued": F.col("before").rlike(r"[\p{L}0-9_]$") | F.col("after").rlike(r"^[\p{L}0-9_]"),
        "assigned": F.col("before").rlike(r"[=:#\"'/]\s?$"), "hinted": hinted,
    }
    plain = F.when(kind == "ip", F.regexp_replace(match, r"\s?[.,]\s?", ".")).otherwise(match)
    wrong = ~overlaps & (~_confirmed(kind, plain) | ((kind == "email") & ~match.rlike(r"\p{L}{2}$")))
    rows = spots.withColumns({"label": overlaps.cast("double"), "wrong": wrong}).where(~F.col("base"))
    return rows.select("key", "kind", "start", "end", "label", "wrong", *[v.cast("double").alias(k) for k, v in features.items()])


def _select(candidates: DataFrame, folder: str) -> DataFrame | None:
    """Candidates that no fixed pattern found but the trees accept: key, kind, start, end."""
    spark = candidates.sparkSession
    counts = candidates.groupBy("kind").agg(F.count("*").alias("all"), F.coalesce(F.sum("label"), F.lit(0)).alias("good")).collect()
    good = sum(c["good"] for c in counts)
    if min(good, sum(c["all"] for c in counts) - good) < LEAST:
        return None
    shares = F.create_map(*[F.lit(x) for c in counts for x in (c["kind"], 1_000_000 * min(1.0, SAMPLE / c["all"]))])
    drawn = F.pmod(F.xxhash64("key", "start", "kind"), F.lit(1_000_000)) < shares[F.col("kind")]
    # three documents in ten are never learned from, so that small tables have candidates to calibrate on
    learned = drawn & (F.pmod(F.xxhash64("key"), F.lit(10)) < 7)
    candidates.where(learned).repartition(4).write.parquet(f"{folder}/sample")
    sample = spark.read.parquet(f"{folder}/sample")
    if sample.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=12, maxDepth=4, maxBins=32, seed=7).fit(assembler.transform(sample))
    judged = lambda rows: trees.transform(assembler.transform(rows)).withColumn("chance", vector_to_array("probability")[1])

    # the lowest chance from which on enough of the other candidates, as far as known, are confirmed ones
    level = F.floor(F.col("chance") * 50) / 50
    steps = judged(candidates.where(~learned & ((F.col("label") == 1) | F.col("wrong")))).groupBy("kind", level.alias("level")).agg(F.sum("label").alias("good"), F.count("*").alias("n")).collect()
    limits = {}
    for kind in KINDS:
        good = n = 0
        for step in sorted((s for s in steps if s["kind"] == kind), key=lambda s: -s["level"]):
            good, n = good + step["good"], n + step["n"]
            if good >= PRECISION * n and step["level"] >= LIKELY:
                limits[kind] = step["level"]
    if not limits:
        return None
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    chosen = judged(candidates.where("label = 0 and not wrong")).where(F.col("chance") >= F.coalesce(limit[F.col("kind")], F.lit(2.0)))
    # spans that overlap become one
    order = W.partitionBy("key", "kind").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(W.unboundedPreceding, -1))
    runs = chosen.withColumn("opens", (F.coalesce(reach, F.lit(-1)) <= F.col("start")).cast("int"))
    runs = runs.withColumn("run", F.sum("opens").over(order.rowsBetween(W.unboundedPreceding, 0)))
    return runs.groupBy("key", "kind", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data: key (columns.row_key of id and text), kind, start, end (exclusive) and base.

    base spans come from the fixed patterns; the others were added by the trees and overlap none of
    their kind. Where the table has too few candidates to learn from, only base spans are found. A
    null or empty text has none. Repeated rows share one key and one set of spans.
    """
    folder = run_folder(docs.sparkSession, "personal-data")
    find_candidates(docs, doc_id, text).write.parquet(f"{folder}/spots")
    spots = docs.sparkSession.read.parquet(f"{folder}/spots")
    base = spots.where("base").select("key", "kind", "start", "end", "base")
    added = _select(_described(spots), folder)
    return base if added is None else base.unionByName(added.withColumn("base", F.lit(False)))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts by kind and all spans as kind:start:end."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    spans = find_personal_data(docs)
    entry = F.struct("start", F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).alias("no"), "end", "kind")
    found = spans.groupBy("key").agg(
        *[F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS],
        _digest(F.collect_list(F.when(F.col("base"), entry))).alias("base_spans"), _digest(F.collect_list(entry)).alias("spans"))
    rows = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key")).join(found, "key", "left")
    return rows.select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce("base_spans", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
