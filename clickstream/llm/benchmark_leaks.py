"""Documents that hold passages of benchmark items, found with spaced seeds.

A spaced seed is a fixed mask over a window of words: only the words at its
positions are hashed, so a window still matches when the others were
substituted. Seeds of the benchmark and of the documents are joined, and
every hit is verified by laying the item over the document at that place:
``PASSAGE_WORDS`` words in a row must agree in all but ``SUBSTITUTED``, where
words that a document's end cuts off count as substituted. A shorter item
must occur whole and unchanged.

Words are runs of letters and digits in lower case. Everything runs as
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.operators.joins import fits_broadcast, join_replicated
from clickstream.sources.storage import ensure_checkpoint_dir
from clickstream.sources.tables import read_table

#: Positions that count in a window. In any 13 words with two substituted ones,
#: at least one of the two masks has a place where it meets neither.
SEEDS = ((0, 1, 2, 3, 5, 7), (0, 1, 4, 8, 9, 10))
PASSAGE_WORDS = 13
SUBSTITUTED = 2


def word_hashes(text: Column) -> Column:
    """The words of ``text`` as an array of 64-bit hashes."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seed_hashes(words: Column) -> Column:
    """``(seed, at)`` for every mask at every place of an array of word hashes."""
    def placed(number: int, mask: tuple[int, ...]) -> Column:
        places = F.when(F.size(words) > mask[-1], F.sequence(F.lit(0), F.size(words) - 1 - mask[-1]))
        return F.transform(F.coalesce(places, F.array().cast("array<int>")), lambda at: F.struct(
            F.xxhash64(F.lit(number), *[F.get(words, at + i) for i in mask]).alias("seed"), at.alias("at")))

    return F.concat(*[placed(k, mask) for k, mask in enumerate(SEEDS)])


def agreeing_words(document: Column, item: Column, shift: Column) -> Column:
    """The most words that agree in any ``PASSAGE_WORDS`` of an item laid over a document at ``shift``."""
    same = F.transform(item, lambda word, i: F.coalesce(
        F.when(i + shift >= 0, (F.get(document, i + shift) == word).cast("int")), F.lit(0)))
    starts = F.sequence(F.lit(1), F.size(item) - PASSAGE_WORDS + 1)
    # Within a transform of one element, the comparison is made once and not for every passage.
    return F.transform(F.array(same), lambda equal: F.array_max(F.transform(starts, lambda at: F.aggregate(
        F.slice(equal, at, PASSAGE_WORDS), F.lit(0), lambda total, x: total + x))))[0]


def whole_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, agreeing_words`` where a document's ``words`` hold all words of an ``item`` in a row."""
    sizes = [row["n"] for row in items.select(F.size("item").alias("n")).distinct().collect()]  # below PASSAGE_WORDS

    def passages(n: int) -> Column:
        places = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - n + 1))
        return F.transform(F.coalesce(places, F.array().cast("array<int>")), lambda at: F.xxhash64(F.slice("words", at, n)))

    found = F.array_distinct(F.concat(F.array().cast("array<bigint>"), *[passages(n) for n in sizes]))
    whole = items.select("item_id", F.xxhash64("item").alias("passage"), F.size("item").alias("agreeing_words"))
    return (join_replicated(documents.select("doc_id", F.explode(found).alias("passage")), whole, "passage")
            .select("doc_id", "item_id", "agreeing_words").distinct())


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, agreeing_words`` for each document and item that share a passage.

    ``documents`` has ``doc_id, text`` and ``benchmark`` has ``item_id,
    text``. Items of fewer than ``PASSAGE_WORDS`` words are found whole only;
    texts without words have no passage. Repeated rows give one result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    every = benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).where(F.size("item") > 0).distinct()
    items, short = every.where(F.size("item") >= PASSAGE_WORDS), every.where(F.size("item") < PASSAGE_WORDS)
    item_seeds = (items.select("item_id", "item", F.explode(seed_hashes(F.col("item"))).alias("s"))
                  .select(F.col("s.seed").alias("seed"), "item_id", F.col("s.at").alias("item_at")))
    words = documents.select("doc_id", word_hashes(F.col("text")).alias("words"))
    seeds = (words.select("doc_id", F.explode(seed_hashes(F.col("words"))).alias("s"))
             .select("doc_id", F.col("s.seed").alias("seed"), F.col("s.at").alias("at")))
    hits = (join_replicated(seeds, item_seeds, "seed")
            .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct().checkpoint())
    hits = hits.join(F.broadcast(items), "item_id") if fits_broadcast(items) else hits.join(items, "item_id")
    agree = agreeing_words(F.col("words"), F.col("item"), F.col("shift"))
    leaks = (join_replicated(words, hits, "doc_id")
             .select("doc_id", "item_id", agree.alias("agreeing_words"))
             .where(F.col("agreeing_words") >= PASSAGE_WORDS - SUBSTITUTED)
             .groupBy("doc_id", "item_id").agg(F.max("agreeing_words").alias("agreeing_words")))
    return leaks if short.isEmpty() else leaks.union(whole_items(words, short))


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents that hold passages of the stored benchmark."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
