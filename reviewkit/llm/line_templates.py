"""Removal of lines and sentences that recur across documents.

Lines are cut at sentence ends, so that a passage inside a longer line is found
as well.  Prose recurs by chance, so a sentence counts as recurring only if it is
long enough and the same word for word.  Other lines, such as menus and notices,
are parsed by a tree of fixed depth, as logs are: the number of words, then the
leading words, then the rest.  Words with digits are variable fields.  In a longer
line the rest is cut into ``SPANS`` spans, any one of which may vary as well.  What
recurs is kept in the first text that has it, in the order of a hash, and dropped
from the others.

All of it is DataFrame operations.  Only hashes of templates are shuffled to
be counted, and equal texts count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit.llm.winnowing import text_key
from reviewkit.session import written

LEADING = 2
SPANS = 4
SPAN_WORDS = 2       # a line with fewer words than this in a span has no variable span
LEAST_WORDS = 3
COPIED_WORDS = 6     # the fewest of a sentence that is compared word for word
LEAST_TEXTS = 3      # with a template
LEAST_COPIES = 2     # with the same words
# After the white space that follows a full stop and closing quotes, or after a full-width stop.
SENTENCE_END = r"(?<=\s)(?<=[.!?…][\"'”’)\]]{0,2}\s)|(?<=[。！？])"


PROSE = r"[.!?…。！？][\"'”’)\]]{0,2}\s*$"


def template_keys(part: Column, whole: Column) -> Column:
    """Hashes of a part's words, odd, and of the templates that it fits, even; ``whole`` parts are all of their line."""
    none = F.array().cast("array<bigint>")
    copied = F.when(part.rlike(rf"\S(\s+\S+){{{COPIED_WORDS - 1}}}"), F.array(F.xxhash64(F.trim(part)).bitwiseOR(F.lit(1)))).otherwise(none)
    masked = F.when(part.rlike("[0-9]"), F.regexp_replace(part, r"[^\s0-9]*[0-9]\S*", "<*>")).otherwise(part)

    def leaves(words: Column) -> Column:
        size = F.size(words)
        width = F.ceil((size - LEADING) / F.lit(SPANS)).cast("int")
        spans = F.transform(F.sequence(F.lit(0), F.lit(SPANS - 1)),
                            lambda i: F.xxhash64(F.slice(words, i * width + LEADING + 1, width)))
        path = F.xxhash64(size, *[F.get(words, F.lit(i)) for i in range(LEADING)])

        def but_one(s: Column) -> Column:
            return F.array(*[F.xxhash64(path, F.lit(free), *[F.get(s, F.lit(i)) for i in range(SPANS) if i != free])
                             for free in range(SPANS)])

        return (F.when(size >= LEADING + SPANS * SPAN_WORDS, F.flatten(F.transform(F.array(spans), but_one)))
                .when(size >= LEAST_WORDS, F.array(F.xxhash64(words))).otherwise(none))

    # A one-element array binds the words once for all their uses.
    templates = F.flatten(F.transform(F.array(F.split(F.trim(masked), r"\s+")), leaves))
    return F.when(whole & ~part.rlike(PROSE), F.concat(copied, F.transform(templates, lambda t: t.bitwiseAND(F.lit(-2))))).otherwise(copied)


def _by_place(entries: Column) -> Column:
    """Array with the ``value`` of each (place, value) at its place, and null at all others."""
    def spread(e: Column) -> Column:
        return F.flatten(F.transform(e, lambda x, i: F.concat(
            F.transform(F.array_repeat(F.lit(0), x["place"] - F.when(i > 0, F.get(e, i - 1)["place"]).otherwise(-1) - 1),
                        lambda _: F.nullif(x["value"], x["value"])),
            F.array(x["value"]))))

    return F.transform(F.array(F.array_sort(entries)), spread)[0]


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         least_texts: int = LEAST_TEXTS) -> DataFrame:
    """(id, text, n_lines, n_dropped) for every row of ``docs``.

    ``text`` lacks the sentences and lines whose words occur in ``LEAST_COPIES`` or
    more different texts, and the lines without sentence ends whose template
    occurs in ``least_texts``, unless this text is the first of them; the others
    keep their order.  So what near copies share stays in one of them.
    ``n_dropped`` counts what is dropped, and a line of which nothing stays goes
    with its line break.  A null text stays null and has no lines.  Blank lines,
    lines of one or two words and short sentences always stay.  Rows with null or repeated
    ids are answered by their own texts; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    keyed = source.withColumn("key", text_key(F.col("text")))
    parts = written(keyed.select("key", F.posexplode(F.split("text", "\n")).alias("line", "whole"))
                    .select("key", "line", "whole", F.posexplode(F.split("whole", SENTENCE_END)).alias("place", "part"))
                    .select("key", "line", "place", template_keys(F.col("part"), F.col("part") == F.col("whole")).alias("templates"))
                    .where("size(templates) > 0"), "line-templates")
    single = parts.select(F.xxhash64("key").alias("turn"), F.explode("templates").alias("template"))
    least = F.when(F.col("template").bitwiseAND(F.lit(1)) == 1, LEAST_COPIES).otherwise(least_texts)
    recurring = (single.distinct().groupBy("template").agg(F.count("*").alias("texts"), F.min("turn").alias("first"))
                 .where(F.col("texts") >= least).select("template", "first"))
    recurring = written(recurring, "recurring-templates")
    dropped = (parts.select("key", "line", "place", F.explode("templates").alias("template"))
               .join(recurring, "template").where(F.col("first") < F.xxhash64("key"))
               .select("key", "line", "place").distinct()
               .groupBy("key", "line").agg(F.collect_list(F.struct("place", F.lit(True).alias("value"))).alias("places"))
               .groupBy("key").agg(F.collect_list(F.struct(F.col("line").alias("place"), _by_place(F.col("places")).alias("value"))).alias("lines"),
                                   F.sum(F.size("places")).alias("n_dropped"))
               .select("key", _by_place(F.col("lines")).alias("dropped"), "n_dropped"))
    dropped = written(dropped, "dropped-lines")

    def rest(line: Column, i: Column) -> Column:
        gone = F.get("dropped", i)
        stay = F.filter(F.split(line, SENTENCE_END), lambda _, j: F.get(gone, j).isNull())
        return F.when(gone.isNull(), line).otherwise(F.when(F.size(stay) > 0, F.array_join(stay, "")))

    # Joining leaves out the nulls of lines that are gone.
    return (keyed.join(dropped, "key", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(F.array_join(F.transform(F.split("text", "\n"), rest), "\n")).alias("text"),
                    F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped")))
