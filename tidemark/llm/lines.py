"""Drop lines that many documents share, decided by sorted line digests and kept as bitmaps.

Digests of all lines are dealt out by range and sorted by document and position,
so that the occurrences of a line pass in order: the first one in each document
counts the documents, and the very first one can be spared. What goes back to
the documents is a bitmap each, never text.

Lines with a large share of all lines would fill a range of their own. A sketch
finds them, and they are counted by aggregates that combine within each task;
being among them changes how a line is counted, not the result.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import checkpointed, read_corpus, unused_name

#: Documents that a line must be in to be dropped, and code points that it must have.
MIN_DOCUMENTS, MIN_CHARACTERS = 10, 1
#: Lines counted by aggregates: the most frequent ones, found by a sketch that tracks ten times as many.
FREQUENT_LINES = 1000
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A document in the tables of this module: its id and a hash of its text.
DOCUMENT = ("doc", "text_hash")


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends, with A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def line_places(docs: DataFrame, doc_id: str, text: str, min_characters: int) -> DataFrame:
    """``digest`` and place of every line whose key is long enough: its document and its position ``at``."""
    key = line_key(F.col("line"))
    lines = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text_hash"), F.posexplode(lines_of(F.col(text))).alias("at", "line"))
    return lines.filter(F.length(key) >= min_characters).select(*DOCUMENT, "at", F.unhex(F.md5(key)).alias("digest"))


def _with_counts(places: DataFrame) -> DataFrame:
    """Places with the number of documents that have the line, and its ``first`` place."""
    place = F.struct(*DOCUMENT, "at")
    short = F.xxhash64("digest")
    tracked = F.expr(f"approx_top_k(xxhash64(digest), {FREQUENT_LINES}, {10 * FREQUENT_LINES})")
    frequent = checkpointed(places.agg(tracked.alias("top")).select(F.explode("top.item").alias("short")))  # FREQUENT_LINES rows at most

    often = places.join(F.broadcast(frequent), short == F.col("short"), "left_semi")
    in_document = often.groupBy("digest", *DOCUMENT).agg(F.min("at").alias("at"))
    counts = in_document.groupBy("digest").agg(F.count(F.lit(1)).alias("documents"), F.min(place).alias("first"))
    often = often.join(F.broadcast(counts), "digest")

    seldom = places.join(F.broadcast(frequent), short == F.col("short"), "left_anti").repartitionByRange("digest")
    line = Window.partitionBy("digest")
    in_order = line.orderBy(*DOCUMENT, "at")
    document = F.struct(*DOCUMENT)
    opens = F.when(F.lag(document).over(in_order) == document, 0).otherwise(1)
    seldom = seldom.withColumn("first", F.first(place).over(in_order)).withColumn("opens", opens)
    seldom = seldom.withColumn("documents", F.sum("opens").over(line)).drop("opens")
    return often.unionByName(seldom)


def _bitmap(words: Column) -> Column:
    """One array of words from pairs of word number and bits, with full words in between."""
    def piece(pair: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(words, i - 1)["word"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), (pair["word"] - before - 1).cast("int")), F.array(pair["bits"]))

    return F.flatten(F.transform(words, piece))


def keep_bitmaps(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
    min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS, spare_first: bool = False,
) -> DataFrame:
    """Which lines stay, for each document that loses some: ``doc``, ``text_hash`` and ``keep``.

    A line goes if at least ``min_documents`` documents have it, everywhere or,
    with ``spare_first``, everywhere but at its first place by id and position.
    Bit ``i % 64`` of word ``i / 64`` of ``keep`` is set if line ``i`` stays;
    lines past the last word stay, so a bitmap ends with the last line dropped.
    Equal rows are one document; rows that share an id alone are not.
    """
    places = _with_counts(checkpointed(line_places(docs, doc_id, text, min_characters)))
    dropped = F.col("documents") >= min_documents
    if spare_first:
        dropped &= ~F.struct(*DOCUMENT, "at").eqNullSafe(F.col("first"))
    bits = F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, at % 64)")))
    words = places.filter(dropped).repartition(*DOCUMENT).groupBy(*DOCUMENT, F.floor(F.col("at") / 64).alias("word")).agg(bits.alias("bits"))
    return words.groupBy(*DOCUMENT).agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words")).select(*DOCUMENT, _bitmap(F.col("words")).alias("keep"))


def without_common_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", kept: str = "kept_lines", **rule) -> DataFrame:
    """``docs`` with the lines that stay as an array column ``kept``; the text itself is not changed.

    ``rule`` is as in ``keep_bitmaps``. All rows stay, those with a null id or
    text too, also if no line of theirs does; the caller's columns are untouched.
    """
    bitmaps = keep_bitmaps(docs, doc_id, text, **rule)
    names = {c: unused_name(docs, c) for c in bitmaps.columns}
    bitmaps = bitmaps.withColumnsRenamed(names)
    same = F.col(f"_left.{doc_id}").eqNullSafe(F.col(names["doc"])) & (F.xxhash64(F.col(f"_left.{text}")) == F.col(names["text_hash"]))
    keep, lines = F.col(names["keep"]), lines_of(F.col(text))

    def stays(_: Column, i: Column) -> Column:
        return F.coalesce(F.getbit(F.get(keep, (i / 64).cast("int")), i % 64) == 1, F.lit(True))

    found = docs.alias("_left").join(bitmaps, same, "left")
    return found.withColumn(kept, F.when(keep.isNull(), lines).otherwise(F.filter(lines, stays))).drop(*names.values())


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them ten documents or more share, and the digest of the text without those."""
    docs = without_common_lines(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
    n_lines = F.size(lines_of(F.col("text"))).cast("long")
    return docs.select(
        "doc_id", n_lines.alias("n_lines"), (n_lines - F.size("kept_lines")).alias("n_dropped"),
        F.sha2(F.array_join("kept_lines", "\n"), 256).alias("kept_sha256"),
    )
