"""Personal identifiers: fixed formats, and unseen ones that occur in the same contexts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.text import row_key, text_of
from shiftlens.sources.tables import read_table

#: Regex of each kind, in the order in which equal starts are listed. A match can only begin where a
#: run of its first characters does, or right after a match; stating so keeps long runs linear.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a kind to occur in it at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"(?:[0-9][ -]?){12}", "phone": r"\+[0-9]"}
#: Tokens that look like an identifier: at least six letters, digits or joining signs, four of them digits.
CANDIDATE = r"(?<![^\s(\"':=#])(?=[A-Za-z_.-]*+(?:[0-9][A-Za-z_.-]*+){4})[A-Za-z0-9][A-Za-z0-9_.-]{4,}[A-Za-z0-9]"
CANDIDATE_HINT = r"[0-9](?:[A-Za-z_.-]*+[0-9]){3}"

ROUNDS = 3
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.6
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a digit string passes the Luhn checksum."""
    def add(total, i):
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (i % 2 + 1)
        return total + F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _part_valid(part: Column) -> Column:
    return (F.length(F.regexp_replace(part, "^0+", "")) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255)


def _is_valid(kind: str) -> Callable[[Column], Column]:
    """The test that a match of the kind's regex has to pass."""
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["value"], r"\."), _part_valid),
        "card": lambda s: F.when(F.length(_digits(s["value"])).between(12, 19), luhn_valid(_digits(s["value"]))).otherwise(False),
        "phone": lambda s: F.length(_digits(s["value"])).between(9, 15),
    }[kind]


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda s: s["kind"] == kind


def _spans(text: str, kind: str, rank: int, pattern: str, hint: str) -> Column:
    """All matches of ``pattern`` as spans. The text between matches gives their positions."""
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)

    def put(state, pair):
        start = (state["at"] + F.length(pair["between"])).cast("int")
        end = (start + F.length(pair["match"])).cast("int")
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("between"), matches.alias("match"))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out")), put, lambda s: s["out"])
    return F.when(F.col(text).rlike(hint), found).otherwise(F.array().cast(_SPANS))


def _context(text: str, start: Column) -> Column:
    """The two words before ``start`` in lower case, null if there are none.

    They are looked for in the last characters first; longer words take a second look at all the text before.
    """
    def before(length: Column) -> Column:
        part = F.substring(text, start - length + 1, length)
        return F.when(length == start, F.concat(F.lit(" "), part)).otherwise(part)

    def words(part: Column) -> Column:
        return F.regexp_extract(part, r"\s(\S+\s+\S+)\s+[(\"']?\z", 1)

    near = before(F.least(start, F.lit(64)))
    cut = (start > 64) & near.rlike(r"\s[(\"']?\z") & (words(near) == "")
    found = F.when(cut, words(before(start))).otherwise(words(near))
    return F.when(F.length(found) > 0, F.regexp_replace(F.lower(found), r"\s+", " "))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its ``found`` identifiers of fixed formats, and ``mentions``: these and all
    identifier-like tokens elsewhere in the text, each with the words before it."""
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("row"), text_of().alias("text"))
    kinds = {k: _spans("text", k, i, p, HINTS[k]) for i, (k, p) in enumerate(FORMATS.items())}
    rows = rows.withColumns({f"_{k}": c for k, c in kinds.items()} | {"_other": _spans("text", "context", len(FORMATS), CANDIDATE, CANDIDATE_HINT)})
    rows = rows.withColumn("found", F.sort_array(F.concat(*(F.filter(f"_{k}", _is_valid(k)) for k in FORMATS))))
    free = F.filter("_other", lambda o: ~F.exists("found", lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"])))
    mention = F.transform(F.concat("found", free), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), F.lower(s["value"]).alias("instance"), _context("text", s["start"]).alias("pattern")))
    return rows.select("doc_id", "row", "found", mention.alias("mentions"))


def score_patterns(mentions: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """The contexts that reliably introduce identifiers, with their ``confidence``.

    ``mentions`` has pattern, instance and kind; instances of a fixed format are the seeds. Patterns and
    different instances form a graph. In each round a pattern scores the mean score of its instances,
    if at least ``min_seeds`` of them are trusted, and an instance the score of its best pattern.
    """
    edges = (mentions.where("pattern IS NOT NULL").groupBy("pattern", "instance")
             .agg(F.max((F.col("kind") != "context").cast("double")).alias("seed")).checkpoint())
    scored = edges.withColumn("score", F.col("seed"))
    for n in range(rounds):
        trusted = F.count_if(F.col("score") >= min_confidence)
        patterns = (scored.groupBy("pattern").agg(F.avg("score").alias("confidence"), trusted.alias("trusted"))
                    .where((F.col("trusted") >= min_seeds) & (F.col("confidence") >= min_confidence)).select("pattern", "confidence").checkpoint())
        if n + 1 < rounds:
            best = edges.join(patterns, "pattern").groupBy("instance").agg(F.max("confidence").alias("_best"))
            scored = edges.join(best, "instance", "left").withColumn("score", F.greatest("seed", F.coalesce("_best", F.lit(0.0))))
    return patterns


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``found``, the identifiers of fixed formats, and ``learned``, those
    that only their context gives away. Null and empty texts have none; repeated rows get equal spans."""
    rows = find_mentions(docs).checkpoint()
    each = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    learned = (each.where("kind = 'context'").join(score_patterns(each), "pattern")
               .groupBy("row").agg(F.collect_set(F.struct("start", F.lit(len(FORMATS)).alias("rank"), "end", "kind", F.col("instance").alias("value"))).alias("learned")))
    return (rows.select("doc_id", "row", "found").join(learned, "row", "left")
            .select("doc_id", "found", F.coalesce("learned", F.array().cast(_SPANS)).alias("learned")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def identifier_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers of every row of ``documents``: counts and a digest of the fixed formats, and all spans."""
    found = find_identifiers(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *(F.size(F.filter("found", _of_kind(k))).cast("long").alias(f"n_{k}") for k in FORMATS),
        F.sha2(_joined(F.col("found")).cast("binary"), 256).alias("base_sha256"),
        _joined(F.concat("found", "learned")).alias("spans"))
