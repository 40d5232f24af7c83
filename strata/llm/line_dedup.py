"""Removal of passages of lines that a corpus has more than once.

A rolling hash runs over the hashes of each text's lines. Wherever it is lowest among lines
with enough words for a passage, there is a boundary. It depends on these lines alone, so two
texts that share a passage also share a boundary in it, whatever stands around. Boundaries
seen once are passed over. The chunks around the others, each the shortest passage with enough
words, are looked up in the whole corpus. Equal chunks side by side make up a match, and it is
removed if its bytes are those of the first place that has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import free_name, let, one_space, saved
from strata.llm.membership import hash_of, with_membership


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _words(line: Column) -> Column:
    return let(F.trim(one_space(line)), lambda x: F.when(x == "", 0).otherwise(F.octet_length(x) - F.octet_length(F.replace(x, F.lit(" "), F.lit(""))) + 1))


def _has_word(line: Column) -> Column:
    return F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))


def chunks(text: Column, over: int) -> Column:
    """The passages of more than ``over`` words that have no more without their last line, or
    without their first: an array of (at, to, boundary, boundary_at, digest).

    Lines without words are passed over, also in the line numbers, which start at 0. The rolling
    hash covers two lines; a passage of one line has that line's hash as its boundary.
    """
    def reach(sizes: Column) -> Column:
        """How many of the sizes make more than ``over``; null if all do not."""
        step = lambda s, n: F.when(s["words"] > over, s).otherwise(F.struct((s["words"] + n).alias("words"), (s["lines"] + 1).alias("lines")))
        return F.aggregate(sizes, F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")), step, lambda s: F.when(s["words"] > over, s["lines"]))

    def chunk(hashes: Column, rolling: Column, i: Column, n: Column) -> Column:
        held = F.when(n == 1, F.slice(hashes, i + 1, F.lit(1))).otherwise(F.slice(rolling, i + 1, F.greatest(n - 1, F.lit(1))))
        made = let(held, lambda x: let(F.array_min(x), lambda low: F.struct(
            i.alias("at"), (i + n - 1).alias("to"), low.alias("boundary"), (i + F.array_position(x, low)).cast("int").alias("boundary_at"),
            F.xxhash64(F.slice(hashes, i + 1, n)).alias("digest"))))
        return F.when(n.isNotNull(), made)

    def found(sizes: Column, hashes: Column, rolling: Column, ahead: Column) -> Column:
        back = lambda i: reach(F.reverse(F.slice(sizes, F.greatest(i - over, F.lit(0)) + 1, F.least(i, F.lit(over)) + 1)))
        # Most passages are the shortest from both sides; they are taken once.
        ending = F.transform(sizes, lambda _, i: let(back(i), lambda n: F.when(F.get(ahead, i - n + 1) != n, chunk(hashes, rolling, i - n + 1, n))))
        return F.array_compact(F.concat(F.transform(ahead, lambda n, i: chunk(hashes, rolling, i, n)), ending))

    lines = F.transform(_lines(text), lambda line: F.struct(_words(line).alias("words"), F.xxhash64(line).alias("hash")))
    return let(F.filter(lines, lambda x: x["words"] > 0), lambda x: let(x["words"], lambda sizes: let(x["hash"], lambda hashes:
               let(F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1))), lambda rolling:
               let(F.transform(sizes, lambda _, i: reach(F.slice(sizes, i + 1, F.lit(over + 1)))), lambda ahead: found(sizes, hashes, rolling, ahead))))))


def _matches(docs: DataFrame, over: int) -> DataFrame:
    """(doc, source, shift, lines) for ``docs`` (doc, text): lines of doc that, moved up by
    shift, seem to stand in source too, which comes first or is the same text."""
    each = saved(docs.select("doc", chunks(F.col("text"), over).alias("chunks"))).select("doc", F.inline("chunks"))
    place = F.xxhash64("doc", "boundary_at")
    again = each.groupBy("boundary").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high").select("boundary")
    near = with_membership(each, F.col("boundary"), again, "again").where("again").select("doc", "at", "to", "boundary", "digest")
    repeated = saved(near.groupBy("boundary", "digest").agg(F.min(F.struct("doc", "at")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    shift = F.col("at") - F.col("first.at")
    # A chunk may overlap the first one like it, which stays whole.
    begin = F.when(F.col("doc") == F.col("first.doc"), F.greatest("at", F.col("to") - shift + 1)).otherwise(F.col("at"))
    spans = near.join(repeated, ["boundary", "digest"]).select("doc", F.col("first.doc").alias("source"), shift.alias("shift"), begin.alias("at"), "to").where("at <= to")
    lines = F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["to"])))))
    return spans.groupBy("doc", "source", "shift").agg(F.collect_set(F.struct("at", "to")).alias("spans")).select("doc", "source", "shift", lines.alias("lines"))  # of one text


def _same_bytes(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``matches`` whose lines are equal byte by byte; ``texts`` (own, text) has each text once."""
    def taken(shift: Column) -> Column:
        return let(F.filter(_lines(F.col("text")), _has_word), lambda lines: F.array_join(F.transform("lines", lambda i: F.get(lines, i - shift)), "\n"))

    here = matches.join(texts, F.col("doc") == F.col("own")).withColumn("here", taken(F.lit(0))).drop("own", "text")
    return here.join(texts, F.col("source") == F.col("own")).where(F.col("here") == taken(F.col("shift"))).select("doc", "lines")


def _line_numbers(text: Column, gone: Column) -> Column:
    """The numbers among all lines of those that ``gone`` (sorted) counts among the lines with
    words, and of the blank lines between two of them."""
    def numbers(at: Column) -> Column:
        last = lambda i, k: F.when(F.get(gone, k + 1) == i + 1, F.get(at, i + 1) - 1).otherwise(F.get(at, i))
        return F.flatten(F.transform(gone, lambda i, k: F.sequence(F.get(at, i), last(i, k))))

    numbered = F.transform(_lines(text), lambda line, i: F.when(_has_word(line), i))
    return let(F.array_compact(numbered), numbers)


def _without_lines(text: Column, gone: Column) -> Column:
    return let(_lines(text), lambda lines: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)), "\n"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", over: int = 50) -> DataFrame:
    """``docs`` without the repeated passages of more than ``over`` words, and with n_removed
    (long), the number of lines removed.

    Passages are whole lines. Of equal ones, the first of the smallest id stays, null ids
    last. Rows that repeat an id and its text are treated alike. Null texts stay null; a text
    may become empty. An empty table gives an empty result.
    """
    docs = docs.drop("n_removed")
    shared, own, gone = (free_name(docs, x) for x in ("has_shared", "own_key", "gone_lines"))
    key = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))

    texts = docs.select(key.alias("own"), F.col(text_col).alias("text"))
    matches = saved(_matches(texts.withColumnRenamed("own", "doc"), over))
    involved = matches.select(F.explode(F.array("doc", "source")).alias("own")).select(hash_of(F.col("own.id"))).distinct()
    involved = saved(with_membership(texts, hash_of(F.col("own.id")), involved, "involved").where("involved").drop("involved").dropDuplicates(["own"]))
    removed = saved(_same_bytes(matches, involved).groupBy("doc").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias(gone)))  # of one text

    # Only texts that lose something are moved.
    docs = with_membership(docs, hash_of(F.col(id_col)), removed.select(hash_of(F.col("doc.id"))), shared)
    whole = docs.where(~F.col(shared)).withColumn("n_removed", F.lit(0).cast("long"))
    cut = docs.where(shared).withColumn(own, key).join(removed.withColumnRenamed("doc", own), own, "left")
    cut = (cut.withColumn(gone, _line_numbers(F.col(text_col), F.col(gone)))
           .withColumn(text_col, F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(_without_lines(F.col(text_col), F.col(gone))))
           .withColumn("n_removed", F.coalesce(F.size(gone), F.lit(0)).cast("long")))
    names = [*(c for c in docs.columns if c != shared), "n_removed"]
    return whole.select(*(f"`{c}`" for c in names)).unionByName(cut.select(*(f"`{c}`" for c in names)))
