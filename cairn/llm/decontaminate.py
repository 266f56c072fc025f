"""Find benchmark passages in documents by a prefix-filtered set join.

An item is cut into windows of ten words. A document that contains a window
must contain its rarest word, which is the one-word prefix that full
containment leaves under an order by rarity. Only document positions of such
words are joined; the window's place in the document follows from the word's
offset, bounds on position and length drop windows that would not fit, and the
words in between are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.exact_dedup import ascii_lower
from cairn.llm.staging import staged
from cairn.sources.tables import read_table

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
BUCKETS = 1 << 20


def words_of(text: Column) -> Column:
    """Runs of digits, ASCII letters (made small) and non-ASCII characters.

    The first and last place are empty where the text begins or ends between
    words.
    """
    return F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS)


def _bucket(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).alias("bucket")


def _marked(words: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``bucket``, null where the word is surely not wanted. At most
    ``BUCKETS`` numbers are broadcast, whatever the size of either side."""
    buckets = F.broadcast(wanted.select(_bucket("word")).distinct())
    return words.join(buckets, _bucket("word") == buckets["bucket"], "left")


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Every run of ``window`` words of each item; a shorter item is one run."""
    words = items.select(F.col(id_col).alias("item_id"), 
                         F.array_remove(words_of(F.col(text_col)), "").alias("words"))
    last = F.greatest(F.size("words") - window, F.lit(0))
    return (words.filter(F.size("words") > 0)
            .select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
            .select("item_id", F.slice("words", F.col("at") + 1, window).alias("window"))
            .distinct())


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """Report the words of each document that belong to a passage of an item.

    A passage is ``window`` consecutive words of an item, or a whole shorter
    item. Returns one row per document: ``doc_id``, ``n_words``, ``n_hit``
    (words inside any passage), ``item_ids`` (items with a passage in the
    document, sorted as strings) and ``contaminated``. Null texts have no
    words, items without words match nothing, and items without an id count in
    ``n_hit`` only. Document ids must be unique; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    owned = item_windows(items, item_id_col, item_text_col, window)
    windows = owned.select("window").distinct()

    in_windows = windows.select("window", F.posexplode("window").alias("offset", "word"))
    # The outer forms of explode spare a second split, made to test for no words.
    counts = (_marked(texts.select(F.explode_outer("words").alias("word")), in_windows)
              .filter("bucket is not null").groupBy("word").agg(F.count("*").alias("uses")))
    rarest = F.min(F.struct(F.coalesce("uses", F.lit(0)), "word", "offset"))
    signed = staged(
        in_windows.join(counts, "word", "left").groupBy("window").agg(rarest.alias("rarest"))
        .select("window", "rarest.word", "rarest.offset"), "windows")

    around = F.slice("words", F.greatest(F.col("at") - window + 2, F.lit(1)), 2 * window - 1)
    n_words = (F.size("words") - F.when(F.element_at("words", 1) == "", 1).otherwise(0)
               - F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0))
    # The first place of every document stays, to carry its number of words.
    places = staged(
        _marked(texts.select("doc_id", "words", F.posexplode_outer("words").alias("at", "word")), signed)
        .filter("bucket is not null or at = 0")
        .select("doc_id", "at", "word", F.size("words").alias("n"), around.alias("around"),
                F.when(F.col("at") == 0, n_words.cast("long")).alias("n_words")), "places")
    start = F.col("at") - F.col("offset")
    length = F.size("window")
    inside = start - F.greatest(F.col("at") - window + 1, F.lit(0)) + 1
    found = (places.join(signed, "word")
             .filter((start >= 0) & (start + length <= F.col("n")))
             .filter(F.slice("around", inside, length) == F.col("window"))
             .select("doc_id", "window", start.alias("start")))

    covered = F.explode(F.sequence("start", F.col("start") + F.size("window") - 1))
    hits = (found.select("doc_id", covered.alias("at")).distinct()
            .groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    matched = (found.select("doc_id", "window").distinct().join(owned, "window")
               .groupBy("doc_id")
               .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return (places.filter("at = 0").select("doc_id", "n_words")
            .join(hits.join(matched, "doc_id", "left"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the whole ``documents`` table."""
    found = contamination(read_table(spark, folder, "documents"),
                          read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        "contaminated")
