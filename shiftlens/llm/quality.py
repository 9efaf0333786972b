"""Quality rules for documents, with boilerplate found as lines that many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.text import SPACE, row_key, text_of
from shiftlens.sources.tables import read_table

#: Words in a repetition window, the fewest words of a document and its largest percentage of repeated words.
WINDOW, MIN_WORDS, MAX_REPEATED = 8, 20, 30
#: A line in more different documents of its host than this number, and than this share of them, is boilerplate.
MAX_DOCUMENTS, MAX_SHARE = 20, 0.04
#: A document that keeps less than this share of its characters without boilerplate is depleted.
MIN_LEFT = 0.2
#: Hot lines are spread over this many tasks when they are matched.
SALTS = 16
#: Smallest word-pair hashes that stand for a text, and how many of them find its near copies.
SKETCH, KEYS = 64, 16


def normal_line(line: Column) -> Column:
    """Lines that differ only in case, digits or outer white space count as one."""
    return F.lower(F.trim(F.regexp_replace(line, "[0-9]", "0")))


def base_metrics(docs: DataFrame) -> DataFrame:
    """Add word and repetition counts of ``text`` to ``docs``; all in one pass, without a shuffle.

    A window is hashed from its words' hashes. Only texts in which some hash occurs twice are then
    sorted by hash to find the repeated windows and the words that they cover.
    """
    stripped = F.regexp_replace(text_of(), rf"\A{SPACE}|{SPACE}\z", "")
    words = F.when(F.length(stripped) > 0, F.split(stripped, SPACE)).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text_of(), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = ", ".join(f"_hashes[i + {k}]" for k in range(WINDOW))
    return (docs.withColumns({"_words": words, "_lines": lines})
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text_of(), F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "_hashes": F.transform("_words", lambda w: F.xxhash64(w))})
            .withColumn("_windows", F.expr(f"IF(size(_hashes) >= {WINDOW}, transform(sequence(0, size(_hashes) - {WINDOW}), i -> xxhash64({parts})), array())"))
            .withColumn("_order", F.expr("IF(size(array_distinct(_windows)) < size(_windows), sort_array(transform(_windows, (h, i) -> struct(h, i))), array())"))
            .withColumn("_twice", F.expr("sort_array(transform(filter(_order, (x, k) -> get(_order, k - 1).h <=> x.h OR get(_order, k + 1).h <=> x.h), x -> x.i))"))
            .withColumn("n_repeat_words", F.expr(
                f"aggregate(_twice, struct(0 AS upto, 0L AS n), (a, i) -> struct(i + {WINDOW} AS upto, a.n + i + {WINDOW} - greatest(a.upto, i) AS n), a -> a.n)"))
            .drop("_words", "_hashes", "_windows", "_order", "_twice"))


def add_sketch(docs: DataFrame) -> DataFrame:
    """Add the ``SKETCH`` smallest hashes of the word pairs of ``text``; case and digits don't matter, as in lines."""
    plain = F.lower(F.translate(text_of(), "123456789", "000000000"))
    return (docs.withColumn("_plain", F.transform(F.split(plain, SPACE), lambda w: F.xxhash64(w)))
            .withColumn("sketch", F.expr(f"slice(sort_array(array_distinct(transform(_plain, (w, i) -> xxhash64(w, get(_plain, i + 1))))), 1, {SKETCH})"))
            .drop("_plain"))


def group_near_copies(texts: DataFrame, min_left: float = MIN_LEFT) -> DataFrame:
    """``host``, ``content`` and ``group`` of ``texts`` (host, content, sketch), each given once.

    Near copies have all but ``min_left`` of their word pairs in common: were that boilerplate, both would
    be depleted. Texts that share hashes are compared with the first text that has these, so the work
    grows with the texts and not with their pairs.
    """
    salts, salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), F.pmod("content", F.lit(SALTS)).cast("int")
    keys = texts.select("host", "content", F.explode(F.slice("sketch", 1, KEYS)).alias("key"))
    shared = (keys.groupBy("host", "key").agg(F.min("content").alias("first"), F.max("content").alias("last"))
              .where("first < last").select("host", "key", "first", salts))
    pairs = (keys.withColumn("salt", salt).join(shared, ["host", "key", "salt"]).where("content <> first")
             .groupBy("host", "content", "first").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    firsts = (texts.join(pairs.select("host", F.col("first").alias("content")).distinct(), ["host", "content"])
              .select("host", F.col("content").alias("first"), F.col("sketch").alias("other"), salts))
    both = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect(both, "sketch"), "other"))
    copies = (pairs.join(texts, ["host", "content"]).withColumn("salt", salt).join(firsts, ["host", "first", "salt"])
              .where(common * (1 + min_left) >= F.size(both) * (1 - min_left))
              .groupBy("host", "content").agg(F.min("first").alias("group")))
    return texts.select("host", "content").join(copies, ["host", "content"], "left").withColumn("group", F.coalesce("group", "content"))


def judge_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT, max_share: float = MAX_SHARE) -> DataFrame:
    """Per row of ``docs`` (doc_id, source, text): the base metrics, its boilerplate and the verdict.

    Normalised lines are hashed, and the different documents that hold a line are counted per source, its
    host; copies and near copies of one text count once, so a text is not boilerplate of itself. Lines in
    more than ``max_documents`` documents, and more than ``max_share`` of the host's, are boilerplate.
    ``kept`` is false for documents that fail the base rules or keep less than ``min_left`` of their
    characters without boilerplate. Null and empty texts have no words and fail; null sources are one
    host; repeated rows get equal verdicts.
    """
    line = F.transform("_lines", lambda x: F.struct(F.xxhash64(normal_line(x)).alias("hash"), F.length(x).alias("chars")))
    rows = (add_sketch(base_metrics(docs.select("doc_id", "source", "text", row_key("doc_id", "text").alias("row"))))
            .withColumn("lines", line)
            .select("doc_id", "row", F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("host"), "n_words", "word_chars",
                    "n_symbols", "n_dup_lines", "n_repeat_words", "lines", F.xxhash64("lines").alias("content"), "sketch",
                    F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + x["chars"]).alias("chars"))
            .checkpoint())
    each = rows.select("row", "host", "content", F.explode("lines").alias("line")).select("row", "host", "content", "line.hash", "line.chars")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    each = each.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int"))
    hosts = rows.where(F.size("lines") > 0).groupBy("host").agg(F.count_distinct("content").alias("size"))
    often = (each.groupBy("host", "hash").agg(F.count_distinct("content").alias("texts")).where(F.col("texts") > max_documents)
             .join(hosts, "host").where(F.col("texts") > max_share * F.col("size")).select("host", "hash", salts))
    held = each.join(often, ["host", "hash", "salt"]).checkpoint()
    # Only texts with such lines need to be told from their near copies.
    texts = (rows.select("host", "content", "sketch").dropDuplicates(["host", "content"])
             .join(held.select("host", "content").distinct(), ["host", "content"]).checkpoint())
    groups = group_near_copies(texts, min_left).checkpoint()
    spare = groups.groupBy("host").agg((F.count(F.lit(1)) - F.count_distinct("group")).alias("spare"))
    frequent = (held.select("host", "content", "hash").distinct().join(groups, ["host", "content"])
                .groupBy("host", "hash").agg(F.count_distinct("group").alias("documents")).where(F.col("documents") > max_documents)
                .join(hosts.join(spare, "host"), "host").where(F.col("documents") > max_share * (F.col("size") - F.col("spare")))
                .select("host", "hash", salts))
    removed = (held.join(frequent, ["host", "hash", "salt"])
               .groupBy("row").agg(F.sum("chars").alias("_removed"), F.collect_set("hash").alias("boilerplate")))
    copies = rows.groupBy("row").agg(F.count(F.lit(1)).alias("_copies"))
    removed = removed.join(copies, "row").withColumn("removed_chars", (F.col("_removed") / F.col("_copies")).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    gone = F.coalesce("removed_chars", F.lit(0).cast("long"))
    return (rows.drop("host", "lines", "content", "sketch").join(removed.drop("_removed", "_copies"), "row", "left")
            .withColumns({"removed_chars": gone, "base_failed": failed,
                          "kept": ~failed & (F.col("chars") - gone >= min_left * F.col("chars"))}))


def quality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality metrics and verdict of every row of ``documents``."""
    return judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_chars")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The kept documents without their boilerplate lines; ``n_chars`` follows the new text."""
    verdict = judge_documents(docs).where("kept").groupBy("row").agg(F.first("boilerplate").alias("_boilerplate"))
    lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_boilerplate", F.xxhash64(normal_line(x))))
    text = F.when(F.col("_boilerplate").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    changed = {"text": text, "n_chars": F.when(F.col("_boilerplate").isNull(), F.col("n_chars")).otherwise(F.length(text).cast("long"))}
    return (docs.withColumn("_row", row_key("doc_id", "text")).join(verdict.withColumnRenamed("row", "_row"), "_row")
            .select(*(changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns)))
