"""Find benchmark passages in documents with spaced seeds, in SQL functions only."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from gridpulse.llm.frames import fingerprint, quoted, without

#: Positions of eight consecutive words that a seed looks at (1) or ignores (0).
MASKS = ("11110111", "11011011", "11101101")
#: Words on either side of a seed that are compared with the benchmark too.
AROUND = 6
#: So many equal words in a row are a quote, whatever the words around them.
RUN = 13
#: Benchmark words that are held in memory at once; a larger benchmark is searched in blocks.
BLOCK_WORDS = 200_000
#: Places that are searched together.
PIECE = 128


def _words(text: Column) -> Column:
    """The lower-case runs of letters and digits, so that case and punctuation don't matter."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _seeds(words: Column, at: Column, masks: Sequence[str]) -> Column:
    """One hash per mask of the words from ``at`` on, leaving out the ignored positions."""
    return F.array(*[F.xxhash64(F.lit(number), *[F.get(words, at + i) for i, used in enumerate(mask) if used == "1"])
                     for number, mask in enumerate(masks)])


def _seeded(rows: DataFrame, masks: Sequence[str]) -> DataFrame:
    """A row for every place and mask of the texts, whose words are in ``_text``.

    It carries ``_words``, the hashes of the words in a piece of the text, and not those of the whole text: Spark holds
    all matches of an input row in memory at once, and a long text may have one at every place.
    A piece has ``AROUND`` more words on either side of its places, null where the text has none.
    """
    edge, span = F.array_repeat(F.lit(None).cast("string"), AROUND), len(masks[0])
    last = F.size("_text") - 2 * AROUND - span
    starts = F.when(last >= 0, F.sequence(F.lit(1), last + 1, F.lit(PIECE)))
    pieces = F.transform(starts, lambda start: F.slice("_text", start, PIECE + span - 1 + 2 * AROUND))
    return (rows.withColumn("_text", F.concat(edge, "_text", edge)).withColumn("_piece", F.explode(pieces)).drop("_text")
            .withColumn("_words", F.transform("_piece", lambda word: F.when(word.isNotNull(), F.xxhash64(word)))).drop("_piece")
            .withColumn("_at", F.explode(F.sequence(F.lit(AROUND), F.size("_words") - AROUND - span)))
            .withColumn("_seed", F.explode(_seeds(F.col("_words"), F.col("_at"), masks))))


def mark_leaks(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", masks: Sequence[str] = MASKS, percent: int = 80) -> DataFrame:
    """Add ``leaked_items``, the sorted ids of the benchmark items that a document quotes.

    Masks of one length say which of several consecutive words must agree.  Where a document and an
    item agree in a seed, the words around it are compared in place; the item counts as quoted if
    ``percent`` of them or more are equal, so single words may have been replaced, or if ``RUN`` words in a row are.

    The list is empty for other documents and for null texts.  An existing column of this name is replaced.
    An item shorter than a mask counts as quoted where all its words occur in a row; null items and items without words are ignored.  The benchmark is searched in blocks
    of bounded size, each sent to all tasks, so documents aren't shuffled for the search.
    """
    span = len(masks[0])
    items = benchmark.select(F.col(quoted(item_col)).alias("_item"), _words(F.col(quoted(item_text_col))).alias("_text")) \
        .where(F.col("_item").isNotNull() & (F.col("_text") != F.array(F.lit("")))).distinct()
    size = F.size("_text")
    words, short = items.agg(F.sum(size), F.sort_array(F.collect_set(F.when(size < span, size)))).first()
    blocks = 1 + (words or 0) // BLOCK_WORDS

    keyed = without(docs, ["leaked_items"]).select("*", *[k.alias(f"_text{i}") for i, k in enumerate(fingerprint(F.col(quoted(text_col))))])
    texts = keyed.where(F.col(quoted(text_col)).isNotNull()).select("_text0", "_text1", _words(F.col(quoted(text_col))).alias("_text"))
    steps = F.sequence(F.lit(-AROUND), F.lit(span + AROUND - 1))
    expected = F.size(F.filter("_near", lambda word: word.isNotNull()))
    same = lambda i: F.coalesce(F.get("_near", i + AROUND) == F.get("_words", F.col("_at") + i), F.lit(False))
    equal = F.size(F.filter(steps, same))
    unbroken = F.contains(F.array_join(F.transform(steps, lambda i: F.when(same(i), "=").otherwise("-")), ""), F.lit("=" * RUN))
    quotes = []
    for used, chosen in [(masks, size >= span), *[(["1" * length], size == length) for length in short]]:
        seeded = _seeded(texts, used)
        for block in range(blocks):
            known = _seeded(items.where(chosen & (F.pmod(F.xxhash64("_item"), F.lit(blocks)) == block)), used) \
                .select(F.col("_seed").alias("_key"), "_item", F.transform(steps, lambda i: F.get("_words", F.col("_at") + i)).alias("_near"))
            # the comparison stays out of the join, whose loop runs for every word and must stay small
            quotes.append(seeded.join(F.broadcast(known), F.col("_seed") == F.col("_key"))
                          .select("_text0", "_text1", "_item", F.when(unbroken, 0).otherwise(100 * equal - percent * expected).alias("_over")))
    found = reduce(DataFrame.union, quotes).groupBy("_text0", "_text1", "_item").agg(F.max("_over").alias("_over")) \
        .where("_over >= 0").groupBy("_text0", "_text1").agg(F.sort_array(F.collect_set("_item")).alias("_items"))
    own = [F.col(quoted(c)) for c in docs.columns if c.lower() != "leaked_items"]
    kind = benchmark.schema[item_col].dataType.simpleString()
    return keyed.join(found, ["_text0", "_text1"], "left") \
        .select(*own, F.coalesce("_items", F.array().cast(f"array<{kind}>")).alias("leaked_items"))
