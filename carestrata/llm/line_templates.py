"""Lines that recur across documents, found by a tree of line templates.

As with the messages of a log, a line is a template with variable fields. The tree has a fixed
depth: a line's leaf is its number of words and its leading words, where a word with a digit counts
as a variable field. Lines of one leaf differ in further fields; a place is fixed where enough
documents have the same word there, else it is variable. A line that has enough fixed places belongs
to the template that they form, or to the leaf's main one if it agrees with that in enough places. A
line that recurs as it stands is a template too, and takes in the rare lines that agree with it.
Templates of many documents are dropped from all but the first one.
Long lines do not recur by chance, so that two documents are enough for them.
Lines shorter than the tree is deep are a leaf each, and need more documents. Lines without a word of
letters only, such as rows of numbers or a lone bracket, are content that happens to agree: they stay.

Only built-in column functions are used.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from carestrata.llm.linked_groups import hash_filter, passes_filter
from carestrata.llm.tables import read_table, stored

FIELD = "<*>"
LONG = 50  # words; longer lines recur from two documents on
SHORT_DOCS = 10  # documents in which a line of fewer words than the tree is deep recurs


def masked(line: Column) -> Column:
    """The line with every word that has a digit as a variable field. Words part at single spaces."""
    fields = F.regexp_replace(line, r"(?<!\S)[^\s\d]*+\d\S*+", FIELD)
    # Most lines have no digit, and a short search tells.
    return F.trim(F.when(line.rlike(r"\d"), fields).otherwise(line))


def word_count(line: Column) -> Column:
    return F.when(line == "", 0).otherwise(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1)


def document_lines(rows: DataFrame, depth: int) -> DataFrame:
    """id, line (masked), key (its hash), words and leaf of each distinct line of (id, text).

    The leaf of a line of fewer words than the tree is deep is the whole line. Such lines are left out
    if all their words are fields, since nothing tells a template then.
    """
    # Masking inside the array makes each masked line a column that later steps read, not recompute.
    lines = rows.select("id", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), masked))).alias("line"))
    lines = lines.where(F.col("line").rlike(r"\p{L}")).withColumn("words", word_count(F.col("line")))
    return lines.select("id", "line", F.xxhash64("line").alias("key"), "words",
                        F.xxhash64("words", F.substring_index("line", " ", depth)).alias("leaf"))


def needed_docs(words: Column, depth: int, min_docs: int) -> Column:
    """In how many documents a line of so many words must stand to recur."""
    return F.when(words > LONG, min(min_docs, 2)).when(words < depth, max(min_docs, SHORT_DOCS)).otherwise(min_docs)


def agreement(a: Column, b: Column) -> Column:
    """In how many places two lines have the same word."""
    return F.size(F.filter(F.zip_with(F.split(a, " "), F.split(b, " "), lambda x, y: x == y), lambda same: same))


def recurring_lines(rows: DataFrame, lines: DataFrame, depth: int, min_docs: int, min_fixed: float) -> DataFrame:
    """key and first (the least document id of its template) of every line whose template recurs.

    ``lines`` holds id, key, leaf and words of :func:`document_lines` of ``rows``.
    """
    counts = stored(lines.groupBy("key", "leaf", "words").agg(F.count("*").alias("docs"), F.min("id").alias("first")))
    needed = needed_docs(F.col("words"), depth, min_docs)
    same = counts.where(F.col("docs") >= needed)
    # The rest of a leaf can still belong to one of these, or be one template with variable fields.
    leaves = stored(counts.groupBy("leaf", "words").agg(F.sum("docs").alias("docs"), F.min("docs").alias("least"), F.count("*").alias("n"))
                    .where((F.col("docs") >= needed) & (F.col("least") < needed) & (F.col("n") > 1)).select("leaf"))
    marked = hash_filter(F.col("leaf"), leaves)
    texts = document_lines(rows, depth).where(passes_filter(rows.sparkSession, F.col("leaf"), marked)).select("key", "leaf", "line")
    members = stored(texts.join(leaves, "leaf").dropDuplicates(["key", "leaf"]).join(counts, ["key", "leaf"]))

    whole = members.where(F.col("docs") >= needed).select("leaf", F.col("key").alias("of"), F.col("line").alias("whole"), F.col("docs").alias("of_docs"))
    close = members.where(F.col("docs") < needed).join(whole, "leaf").withColumn("n_same", agreement(F.col("line"), F.col("whole")))
    taken = stored(close.where(F.col("n_same") >= min_fixed * F.col("words")).groupBy("key", "first").agg(
        F.max_by("of", F.struct("n_same", "of_docs", "of")).alias("of")))
    # A template's first document is the least one of the whole line's and its variants'.
    firsts = same.select(F.col("key").alias("of"), "first").unionByName(taken.select("of", "first")).groupBy("of").agg(F.min("first").alias("first"))
    wholes = same.select("key", F.col("key").alias("of")).unionByName(taken.select("key", "of")).join(firsts, "of").select("key", "first")

    open_still = members.where(F.col("docs") < needed).join(taken.select("key", F.lit(True).alias("taken")), "key", "left")
    places = stored(open_still.select("leaf", "key", "docs", "words", F.when(F.col("taken").isNull(), F.col("first")).alias("first"),
                                      F.posexplode(F.split("line", " ")).alias("place", "word")))
    fixed = stored(places.groupBy("leaf", "words", "place", "word").agg(F.sum("docs").alias("n")).where(F.col("n") >= needed).drop("words"))
    main = fixed.groupBy("leaf", "place").agg(F.max_by("word", F.struct("n", "word")).alias("main"))
    fixed = fixed.join(main, ["leaf", "place"]).select("leaf", "place", "word", (F.col("word") == F.col("main")).cast("int").alias("is_main"))
    # The sum over the fixed places identifies the template without gathering its words; the main one is 0.
    part = F.xxhash64("place", "word").cast("decimal(38,0)")
    enough = min_fixed * F.col("words")
    formed = (places.join(fixed, ["leaf", "place", "word"]).groupBy("leaf", "key", "docs", "first", "words")
              .agg(F.count("*").alias("n_fixed"), F.sum("is_main").alias("n_main"), F.sum(part).alias("template"))
              .where(F.col("n_fixed") >= enough)
              .withColumn("template", F.when(F.col("n_main") >= enough, F.lit(0)).otherwise(F.col("template"))))
    shared = formed.groupBy("leaf", "words", "template").agg(F.sum("docs").alias("n"), F.min("first").alias("least")).where(F.col("n") >= needed).drop("words")
    # Lines taken in by a whole one count here, but that one's first document keeps them.
    formed = formed.where(F.col("first").isNotNull()).join(shared, ["leaf", "template"])
    return wholes.unionByName(formed.select("key", F.col("least").alias("first")))


def copies(found: DataFrame, lines: DataFrame, part: float) -> DataFrame:
    """_id of every document that shares ``part`` of its words, and of the other's, with one first document."""
    sizes = lines.groupBy("id").agg(F.sum("words").alias("size"))
    shared = found.groupBy("id", "first").agg(F.sum("words").alias("shared"))
    most = shared.groupBy("id").agg(F.max_by(F.struct("first", "shared"), F.struct("shared", "first")).alias("m")).select("id", "m.*")
    both = most.join(sizes, "id").join(sizes.select(F.col("id").alias("first"), F.col("size").alias("first_size")), "first")
    return both.where(F.col("shared") >= part * F.greatest("size", "first_size")).select(F.col("id").alias("_id"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", depth: int = 3,
                         min_docs: int = 3, min_fixed: float = 0.8, dropped_col: str | None = None,
                         spare_copies: float | None = None) -> DataFrame:
    """``docs`` without the lines whose template occurs in ``min_docs`` documents or more.

    Lines of over ``LONG`` words need two documents, those of fewer than ``depth`` words ``SHORT_DOCS``.
    The document with the least id keeps the template's lines, so that no content is lost. All rows
    and columns stay; a text whose lines all go becomes empty, a null text stays null. Rows that
    repeat an id count once for each row. ``dropped_col`` names an added column with the number of
    lines dropped. With ``spare_copies``, a text stays whole if it shares that part of its words, and of
    the other's, with the first document of its recurring lines: it is a copy of that document, not a
    text with boilerplate, and would leave a fragment.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = stored(document_lines(rows, depth).select("id", "key", "leaf", "words"))
    found = lines.join(recurring_lines(rows, lines, depth, min_docs, min_fixed), "key").where("id <> first")
    dropped = found.groupBy(F.col("id").alias("_id")).agg(F.collect_set("key").alias("_keys"))
    if spare_copies is not None:
        dropped = dropped.join(copies(found, lines, spare_copies), "_id", "left_anti")
    split = F.split(text_col, "\n")
    left = F.filter(split, lambda line: ~F.array_contains("_keys", F.xxhash64(masked(line))))
    joined = docs.join(dropped, F.col(id_col) == F.col("_id"), "left")
    kept = joined.withColumn("_lines", F.when(F.col("_keys").isNotNull(), left))
    if dropped_col:
        kept = kept.withColumn(dropped_col, F.coalesce(F.size(split) - F.size("_lines"), F.lit(0)))
    text = F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(F.array_join("_lines", "\n"))
    return kept.withColumn(text_col, text).drop("_id", "_keys", "_lines")


def documents_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents, and how many were dropped."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs, dropped_col="n_dropped_lines")
