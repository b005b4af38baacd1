"""Removal of passages that documents repeat, by overlapping three-line windows.

Paragraphs are first broken into one line per sentence, and long sentences into short
lines, so that a passage is found in the middle of a paragraph or sentence too. Every three
consecutive lines of a text are hashed as one window. A window that occurs more than once in the corpus stays where it
comes first, by doc_id and then by place in the text; the lines under its later
occurrences go. Overlapping windows are merged, so that they cover a repeated passage
of any length. Blank lines don't count as lines of a window and go only within a removed
passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_work_dir

WINDOW_LINES = 3
#: Buckets of window hashes whose sizes are estimated, and how many times the mean size a
#: bucket has if it holds a frequent window.
BUCKETS, FREQUENT = 4096, 4
#: One in so many texts is enough for this estimate, which only decides how windows are
#: dealt over tasks. Windows of frequent buckets are dealt over so many groups first.
ESTIMATE, GROUPS = 16, 64
#: The place of a group's number in the upper bits of a window's hash.
GROUP_SHIFT = 58
#: Characters that a passage within one or two paragraphs must have, so that stock phrases
#: of a few short sentences, such as a license line, stay.
PASSAGE_CHARS = 100
#: The space after a sentence.
SENTENCE_END = r"(?<=[.!?]) "
#: Words that a line within a paragraph has at most.
LINE_WORDS = 10
#: Spaces at which a longer sentence is broken: before words with a rare first letter, then,
#: in parts that are still too long, before more and more frequent ones, in the end before
#: any. The words alone set the places, so at most LINE_WORDS words at either end of a
#: passage depend on what stands around it, and 50 words hold three equal lines anywhere.
#: For each kind but the last, these are the first letters of words that stay with the line.
UNBROKEN = ["abcdehilnorstu", "acdehilort", "adehiot", "aeot", "et"]


def _line_pattern() -> str:
    """A regular expression for one line and the space or line break after it.

    A line goes up to the first break if that leaves LINE_WORDS words at most, or else up to
    the first break of the next kind. A line that begins at a break of one kind is part of a
    sentence too long for all kinds before it, so those are not tried there.
    """
    word = r"[^ \n]*+"
    begin = rf"(?<![^\n])|(?<={SENTENCE_END})"

    def line(begin: str, first: str) -> str:
        """A line of words that begin with `first`, from the second word on."""
        more = rf" {first}(?<!{SENTENCE_END})"
        return rf"(?:{begin}){word}(?:{more}{word}){{0,{LINE_WORDS - 1}}}+(?!{more})"

    kinds = [line(rf"(?![{letters}\n])|{begin}", rf"(?=[{letters}\n])") for letters in UNBROKEN]
    return "(" + "|".join([line(begin, ""), *kinds, word]) + r")[ \n]"


LINE = _line_pattern()


def _lines(text: Column) -> Column:
    """The lines of a text or paragraph, found in one pass."""
    return F.regexp_extract_all(F.concat(text, F.lit("\n")), F.lit(LINE), F.lit(1))


def broken_lines(text: Column) -> Column:
    """The text's lines, one per sentence or part of a long one, each with the number of
    its paragraph."""

    def numbered(paragraph: Column, i: Column) -> Column:
        return F.transform(_lines(paragraph), lambda line: F.struct(i.alias("paragraph"), line.alias("line")))

    return F.flatten(F.transform(F.split(text, "\n", -1), numbered))


def joined_lines(lines: Column) -> Column:
    """The text of broken lines: a space within a paragraph, a line break between two."""

    def with_mark(x: Column, i: Column) -> Column:
        before = F.get(lines, i - 1)["paragraph"]
        return F.concat(F.when(i == 0, "").when(before == x["paragraph"], " ").otherwise("\n"), x["line"])

    return F.array_join(F.transform(lines, with_mark), "")


def place() -> Column:
    """A document's number in the order of documents: rows without an id come before all
    others, in the order of their texts' hashes."""
    unnamed = F.lit(-(2**63)) + F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1))
    return F.coalesce(F.col("doc_id").cast("long"), unnamed)


def windows(docs: DataFrame) -> DataFrame:
    """Every three consecutive lines with a word, for documents with their place: the hash
    `window`, first_line and the number of `further` lines up to the last."""
    # Most lines begin with a character after the space, which spares the search for a word.
    worded = lambda line: (line >= "!") | F.regexp_like(line, F.lit("[^ \\t\\x0B\\f\\r]"))
    hashes = F.transform(_lines(F.col("text")), lambda line, i: F.struct(i.alias("at"), F.when(worded(line), F.xxhash64(line)).alias("hash")))
    # An exploded array of one builds the lines once, not for each use of them.
    lines = docs.select("place", "text_hash", F.explode(F.array(F.filter(hashes, lambda x: x["hash"].isNotNull()))).alias("w"))
    n_windows = F.greatest(F.size("w") - (WINDOW_LINES - 1), F.lit(0))
    shifted = F.arrays_zip(
        F.col("w").alias("x"), F.slice("w", 2, F.size("w")).alias("y"), F.slice("w", 3, F.size("w")).alias("z")
    )
    # What differs between the windows of a text comes first: a shuffle packs the rest well.
    return lines.select("place", "text_hash", F.explode(F.slice(shifted, 1, n_windows)).alias("t")).select(
        F.xxhash64("t.x.hash", "t.y.hash", "t.z.hash").alias("window"),
        F.col("t.x.at").alias("first_line"),
        (F.col("t.z.at") - F.col("t.x.at")).alias("further"),
        "place",
        "text_hash",
    )


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Later occurrences of repeated windows: place, text_hash, first_line and further.

    Each window is shuffled once and compared in the task of its hash. Windows that are so
    frequent that they would fill such a task are compared within groups of texts, and the
    first of each group once more with each other.
    """
    bucket = F.col("window").bitwiseAND(F.lit(BUCKETS - 1))
    some = windows(docs.where(F.pmod("text_hash", F.lit(ESTIMATE)) == 0))
    sizes = {r.bucket: r.n for r in some.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n")).collect()}
    frequent = bucket.isin([k for k, n in sizes.items() if n * BUCKETS > FREQUENT * sum(sizes.values())])
    # A group changes the upper bits of the hash only, and the same again brings them back.
    group = F.when(frequent, F.shiftleft(F.pmod(F.xxhash64("text_hash"), F.lit(GROUPS)), GROUP_SHIFT)).otherwise(0)
    grouped = F.col("window").bitwiseXOR(group)
    dealt = windows(docs).withColumn("window", grouped).repartition("window")
    # Sorting all by one number is fast, so here the first occurrence is a minimum and not a
    # rank. Equal occurrences are copies of one document.
    occurrence = F.struct("place", "text_hash", "first_line")
    found = dealt.withColumn("first", F.min(occurrence).over(Window.partitionBy("window"))).where(occurrence > F.col("first"))
    # The partition's number keeps this filter behind the shuffle, so that both parts read the
    # same one and texts are split once, but only frequent windows are sorted again.
    again = dealt.where(F.when(frequent, F.spark_partition_id() >= 0))
    rank = F.rank().over(Window.partitionBy("window").orderBy("place", "text_hash", "first_line"))
    firsts = again.withColumn("n", rank).where("n = 1").withColumn("window", grouped).withColumn("n", rank)
    columns = ["place", "text_hash", "first_line", "further"]
    return found.select(columns).unionByName(firsts.where("n > 1").select(columns))


def merged_passages(spans: Column) -> Column:
    """Passages made of the windows that share lines, from an ordered array of windows."""
    begins = F.filter(spans, lambda s, i: (i == 0) | (s["first_line"] > F.get(spans, i - 1)["last_line"]))
    ends = F.filter(spans, lambda s, i: (i == F.size(spans) - 1) | (F.get(spans, i + 1)["first_line"] > s["last_line"]))
    return F.zip_with(begins, ends, lambda a, b: F.struct(a["first_line"].alias("first_line"), b["last_line"].alias("last_line")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages removed from `text`, and `n_chars`, where
    there is one, set to the new length. `lines_removed` is added, a sentence or part
    of a long one being a line.

    Texts under three lines with a word are never changed, and null texts stay
    null. Passages that span fewer than three paragraphs count from PASSAGE_CHARS
    on. Rows that repeat both id and text count as one document: they keep the
    same lines. Null ids come first in the order of occurrences. No row is
    dropped; a text whose every line is repeated becomes empty.
    """
    placed = docs.select(place().alias("place"), F.hash("text").alias("text_hash"), "text")
    span = F.struct("first_line", (F.col("first_line") + F.col("further")).alias("last_line"))
    spans = repeated_windows(placed).groupBy("place", "text_hash").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    removed = spans.select(F.col("place").alias("_place"), F.col("text_hash").alias("_hash"), merged_passages(F.col("spans")).alias("_passages"))
    same = (place() == F.col("_place")) & (F.hash("text") == F.col("_hash"))
    joined = docs.join(removed, same, "left").withColumn("_lines", F.when(F.col("_passages").isNotNull(), broken_lines(F.col("text"))))

    def counts(passage: Column) -> Column:
        first, last = passage["first_line"], passage["last_line"]
        size = F.aggregate(F.slice("_lines", first + 1, last - first + 1), F.lit(-1), lambda n, x: n + F.length(x["line"]) + 1)
        paragraph = lambda i: F.get("_lines", i)["paragraph"]
        return (size >= PASSAGE_CHARS) | (paragraph(last) - paragraph(first) >= WINDOW_LINES - 1)

    covered = F.flatten(F.transform(F.filter("_passages", counts), lambda p: F.sequence(p["first_line"], p["last_line"])))
    joined = joined.withColumn("_covered", covered)
    changed = F.coalesce(F.size("_covered") > 0, F.lit(False))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_covered"))
    joined = joined.withColumn("_kept", F.when(changed, F.transform(kept, lambda i: F.get("_lines", i))))
    # A filter on the new text can't move below explode, where it would build the lines anew for each line.
    text = F.when(changed, joined_lines(F.col("_kept"))).otherwise(F.col("text"))
    out = joined.withColumn("text", F.explode(F.array(text)))
    out = out.withColumn("lines_removed", F.when(changed, F.size("_covered")).otherwise(0))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*[c for c in docs.columns if c != "lines_removed"], "lines_removed")


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents, or earlier parts of
    the same one, hold."""
    ensure_work_dir(spark)
    return remove_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
