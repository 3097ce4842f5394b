"""Document fingerprints by invertible Bloom lookup sketches of their pieces.

A text is a set of piece digests: its paragraphs, long ones in parts, and its opening in shorter
parts, so that short texts have several too. Every digest is added to one cell in each of three
tables; a cell keeps a count and the XOR of its digests and of their check values. Subtracting two
sketches cancels what the texts share. Cells left with a single digest reveal it, and removing it
from its other cells reveals more, until all differing digests are known. If too many differ for the
sketch, the texts are compared again with a larger one.

Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession, Window

from carestrata.llm.tables import read_table

TABLES = 3
CELLS = 8  # per table of a fingerprint
PIECE, OPENING, OPENING_PIECE = 512, 128, 16
ROUNDS = 16
PART = 48  # digests of two long texts in one pair of larger sketches, on average at most


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def empty_cell() -> Column:
    return F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))


def piece_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's pieces; none for an empty or null text."""
    parts = F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{PIECE}}}"), F.lit(0))
    opening = F.regexp_extract_all(F.substring(text, 1, OPENING), F.lit(rf"(?s).{{1,{OPENING_PIECE}}}"), F.lit(0))
    both = F.concat(F.transform(parts, lambda p: F.xxhash64(p)), F.transform(opening, lambda p, i: F.xxhash64(p, i)))
    return F.coalesce(F.array_distinct(both), F.array().cast("array<bigint>"))


def check(key: Column) -> Column:
    return F.xxhash64(key).bitwiseAND(0xFFFFFFFF)


def placed(key: Column, n: Column, size: Column) -> Column:
    """A digest with its count, its check value and its cell in each table."""
    cells = [(F.pmod(F.shiftrightunsigned(key, 20 * t), size) + size * t).cast("int").alias(f"cell{t}") for t in range(TABLES)]
    return F.struct(n.alias("n"), key.alias("key"), check(key).alias("check"), *cells)


def combined(a: Column, b: Column, sign: int) -> Column:
    return F.struct((a.n + b.n * sign).alias("n"), a.key.bitwiseXOR(b.key).alias("key"), a.check.bitwiseXOR(b.check).alias("check"))


def sketch(digests: Column, size: Column) -> Column:
    """The cells of all tables, ``size`` cells each."""
    def cells(entries: Column, table: int) -> Column:
        return F.transform(F.sequence(size * table, size * (table + 1) - 1), lambda i: F.aggregate(
            F.filter(entries, lambda e: e[f"cell{table}"] == i), empty_cell(), lambda a, e: combined(a, e, 1)))

    return let(F.transform(digests, lambda d: placed(d, F.lit(1), size)),
               lambda entries: F.concat(*[cells(entries, t) for t in range(TABLES)]))


def subtracted(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: combined(x, y, -1))


def peeled(cells: Column, size: Column) -> Column:
    """The digests by which two sketches differ, from their subtracted cells; null if some stay hidden."""
    def peel(state: Column, _: Column) -> Column:
        single = F.filter(state.cells, lambda c: (F.abs(c.n) == 1) & (c.check == check(c.key)))
        return let(F.transform(F.array_distinct(single), lambda c: placed(c.key, c.n, size)),
                   lambda found: F.when(F.size(found) == 0, state).otherwise(F.struct(
                       F.transform(state.cells, lambda c, i: F.aggregate(
                           F.filter(found, lambda f: (f.cell0 == i) | (f.cell1 == i) | (f.cell2 == i)),
                           c, lambda a, f: combined(a, f, -1))).alias("cells"),
                       F.concat(state.found, F.transform(found, lambda f: f.key)).alias("found"))))

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, peel, lambda end: F.when(
        F.forall(end.cells, lambda c: (c.n == 0) & (c.key == 0)), end.found))


def divided(pair: Column, parts: Column, shift: int) -> Column:
    """The digests of both texts dealt over ``parts`` pairs by bits of their check values."""
    def own(digests: Column, i: Column) -> Column:
        return F.filter(digests, lambda d: F.shiftright(check(d), shift) % parts == i)

    return F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.struct(own(pair.a, i).alias("a"), own(pair.b, i).alias("b")))


def likeness(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """The share of all pieces of two texts that both have, 1 for equal and 0 for unlike texts.

    ``a`` and ``b`` are the digests, ``sketch_a`` and ``sketch_b`` their fingerprints' cells. If the
    fingerprints differ in more digests than they can reveal, a larger sketch has room for all to
    differ, and then one of twice that size. Long texts deal their digests over several such
    sketches, in two steps; both texts deal alike, so the differences add up to the whole.
    """
    total = F.size(a) + F.size(b)

    def n_differ(pair: Column) -> Column:
        def attempt(factor: int) -> Column:
            return let((F.floor((F.size(pair.a) + F.size(pair.b)) / 2) + 6).cast("int") * factor,
                       lambda size: peeled(subtracted(sketch(pair.a, size), sketch(pair.b, size)), size))

        # Should chance hide digests even there, the sets are compared directly.
        direct = F.concat(F.array_except(pair.a, pair.b), F.array_except(pair.b, pair.a))
        return F.size(F.coalesce(attempt(1), attempt(2), direct))

    def added(pairs: Column, count: Callable[[Column], Column]) -> Column:
        return F.aggregate(pairs, F.lit(0), lambda n, pair: n + count(pair))

    def all_differ(parts: Column) -> Column:
        return added(divided(F.struct(a.alias("a"), b.alias("b")), parts, 0),
                     lambda pair: added(divided(pair, parts, 16), n_differ))

    return F.when(total == 0, 1.0).otherwise(let(
        peeled(subtracted(sketch_a, sketch_b), F.lit(CELLS)),
        lambda differ: 1 - F.when(differ.isNotNull(), F.size(differ)).otherwise(
            let(F.ceil(F.sqrt(total / PART)).cast("int"), all_differ)) / total))


def fingerprint(cells: Column) -> Column:
    """The cells as text: count, digests and check values in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(".", c.n.cast("string"), F.hex(c.key), F.hex(c.check))), " ")


def with_next_row(rows: DataFrame, columns: list[str], parts: int = 256) -> DataFrame:
    """Adds ``next_<column>`` of the row with the next id; the last row is followed by the first.

    ``rows`` has a numeric ``id``. Ranges of ids are sorted apart from each other, and the first row
    of each range follows the last one of the range before.
    """
    bounds = rows.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)], 10 * parts)).first()[0] or []
    bounds = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<double>")
    rows = rows.withColumn("part", F.size(F.filter(bounds, lambda b: b < F.col("id"))))
    order = Window.partitionBy("part").orderBy("id", "text")
    found = F.struct(*columns)
    rows = rows.withColumn("next", F.lead(found).over(order))
    firsts = rows.groupBy("part").agg(F.min_by(found, F.struct("id", "text")).alias("first"))
    # One row per range: their order needs no partitions.
    ranges = Window.orderBy("part")
    edge = firsts.select(F.lag("part").over(ranges).alias("part"), "first")
    last = firsts.agg(F.max("part").alias("part"), F.min_by("first", "part").alias("first"))
    edge = edge.where(F.col("part").isNotNull()).unionByName(last)
    joined = rows.join(edge, "part", "left").withColumn("next", F.coalesce("next", "first"))
    return joined.select(*rows.drop("part", "next").columns, *[F.col(f"next.{c}").alias(f"next_{c}") for c in columns])


def fingerprint_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every whole text and of an edited version, and how alike they are.

    The edited version has the last quarter of its characters replaced by as many from the start of
    the next text by id, or by all of it. Returns id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited version and to the next
    text). A null text counts as empty; two empty texts are equal. Repeated rows are all kept; other
    columns of ``docs`` are not carried.
    """
    size = F.lit(CELLS)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    both = with_next_row(rows, ["text"]).withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), F.substring("next_text", F.lit(1), quarter))
    texts = F.array("text", edited, "next_text")
    # Each step's result is an array element, which later steps read instead of computing it again.
    sets = F.transform(texts, lambda t: F.struct(t.alias("text"), piece_digests(t).alias("set")))
    known = F.transform(sets, lambda s: F.struct(s.text, s.set, sketch(s.set, size).alias("cells")))

    def compared(v: Column) -> Column:
        near = [likeness(v[0].set, v[k].set, v[0].cells, v[k].cells) for k in (1, 2)]
        return F.struct(F.sha2(v[1].text.cast("binary"), 256).alias("edited_sha256"), fingerprint(v[0].cells).alias("fingerprint"),
                        fingerprint(v[1].cells).alias("edited_fingerprint"), near[0].alias("near_edited"), near[1].alias("near_next"))

    out = both.select(F.col("id").alias(id_col), "n_chars", F.explode(F.transform(F.array(known), compared)).alias("v"))
    return out.select(id_col, "n_chars", "v.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and their likeness to an edited version and to the next one."""
    return fingerprint_versions(read_table(spark, data_dir, "documents"))
