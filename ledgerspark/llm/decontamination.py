"""Test passages in training documents, found with a positional inverted index.

The index holds where in which document every word of the test set stands.  A
passage is looked up from its rarest word: that word's list gives all places
where the passage could start, the next rarest word's list, shifted by the
distance of the two, leaves few of them, and the lists of the other words
confirm the rest.  Only joins and aggregates of slim rows are used; no text is
compared with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.words import word_list
from ledgerspark.operators.joins import bounded_broadcast, skew_aware_lookup_join
from ledgerspark.session import stored

WINDOW_WORDS = 10
BROADCAST_ROWS = 500_000
END_OF_TEXT = ""  # stands after the last word of every document, so its position is the word count


def passages(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every run of ``size`` words of the items, or a shorter item as a whole: ``item_id``, ``passage``, ``words``.

    Equal passages have the same number, whichever items they come from.
    Items without words have none.
    """
    words = word_list(F.col("text"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    runs = benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0).select(
        "item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, size))).alias("words"))
    return runs.select("item_id", F.xxhash64("words").alias("passage"), "words").distinct()


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Positions of the words in ``vocabulary`` (a column ``term`` of word hashes): ``row``, ``doc_id``, ``at``, ``term``.

    ``row`` numbers the rows of ``docs``, so documents that share an id stay
    apart.  Each has one more entry for the end of its text.
    """
    words = F.concat(word_list(F.col("text")), F.array(F.lit(END_OF_TEXT)))
    entries = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words"))
               .select("row", "doc_id", F.posexplode("words").alias("at", "word"))
               .select("row", "doc_id", "at", F.xxhash64("word").alias("term")))
    known = vocabulary.union(docs.sparkSession.range(1).select(F.xxhash64(F.lit(END_OF_TEXT)))).distinct()
    return stored(entries.join(bounded_broadcast(known, BROADCAST_ROWS), "term", "left_semi"), "word_index")


def occurrences(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Where ``phrases`` (``passage``, ``words``) stand word for word: ``row``, ``passage``, ``start``, ``length``."""
    counts = stored(index.groupBy("term").agg(F.count("*").alias("n")), "word_counts")
    terms = (phrases.select("passage", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
             .select("passage", "length", "offset", F.xxhash64("word").alias("term")))
    # A frequent word stands in many passages, so the join may not gather them in one task.
    by_rarity = (skew_aware_lookup_join(terms, counts, "term", broadcast_rows=BROADCAST_ROWS).groupBy("passage", "length")
                 .agg(F.sort_array(F.collect_list(F.struct("n", "offset", "term"))).alias("terms"))
                 .where(F.size("terms") == F.col("length")))  # a word that never occurs rules the passage out
    by_rarity = stored(by_rarity, "passages")
    rarest = by_rarity.select("passage", "length", F.col("terms")[0].alias("first"), F.get("terms", F.lit(1)).alias("second"))
    places = index.join(bounded_broadcast(rarest, BROADCAST_ROWS), F.col("term") == F.col("first.term")).select(
        "row", "passage", "length", "second", (F.col("at") - F.col("first.offset")).alias("start"))
    places = places.where("start >= 0")

    # Intersect with the list of the second rarest word, at its own offset.
    seconds = bounded_broadcast(rarest.where("second is not null").select(F.col("second.term").alias("term")).distinct(), BROADCAST_ROWS)
    second_list = index.join(seconds, "term", "left_semi").select("row", "term", "at")
    two_words = places.where("second is not null").withColumns(
        {"term": F.col("second.term"), "at": (F.col("start") + F.col("second.offset")).cast("int")})
    both = two_words.join(second_list, ["row", "term", "at"], "left_semi")
    columns = ["row", "passage", "length", "start"]
    likely = stored(both.select(columns).union(places.where("second is null").select(columns)), "likely_places")

    # Every further word must stand at its offset too.
    rest = F.slice("terms", 3, F.greatest(F.col("length") - 2, F.lit(0)))
    wanted = likely.join(bounded_broadcast(by_rarity.select("passage", rest.alias("rest")), BROADCAST_ROWS), "passage").select(
        *columns, F.explode("rest").alias("word")).select(
        *columns, F.col("word.term").alias("term"), (F.col("start") + F.col("word.offset")).cast("int").alias("at"))
    spots = stored(wanted.select("row", "term", "at").distinct(), "wanted_words")
    present = index.select("row", "term", "at").join(bounded_broadcast(spots, BROADCAST_ROWS), ["row", "term", "at"], "left_semi")
    confirmed = (wanted.join(present, ["row", "term", "at"]).groupBy(columns).agg(F.count("*").alias("n"))
                 .where(F.col("n") == F.col("length") - 2).select(columns))
    return confirmed.union(likely.where("length <= 2"))


def near_passages(index: DataFrame, benchmark: DataFrame, words: int = 3, within: int = 30) -> DataFrame:
    """Documents where an item's ``words`` rarest words stand within ``within`` words, in any order: ``row``, ``item_id``.

    Finds passages that were reworded around their telling words.  Items of
    fewer different words are passed over.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    terms = benchmark.select("item_id", F.explode(F.array_distinct(word_list(F.col("text")))).alias("word")).select(
        "item_id", F.xxhash64("word").alias("term")).distinct()
    order = Window.partitionBy("item_id").orderBy("n", "term")
    telling = terms.join(counts, "term", "left").na.fill(0, ["n"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= words)
    found = index.join(bounded_broadcast(telling.select("item_id", "term"), BROADCAST_ROWS), "term")
    # From each of these words on, all of them must stand within the next ``within`` words.
    ahead = Window.partitionBy("row", "item_id").orderBy("at").rangeBetween(0, within - 1)
    together = found.select("row", "item_id", F.size(F.collect_set("term").over(ahead)).alias("n"))
    return together.where(F.col("n") == words).select("row", "item_id").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: how much of it is test passages, and whose.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside any passage found),
    ``n_items`` and ``items_sha256`` (items with such passages; digest of their
    ids, sorted as strings and joined by commas), ``contaminated``, and
    ``n_near_items`` (items whose rarest words stand close together).  A null
    text has no words.  Items that share an id count as one.
    """
    windows = stored(passages(benchmark.select("item_id", "text"), size), "test_passages")
    vocabulary = windows.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("term")).distinct()
    index = build_index(docs, vocabulary)
    found = stored(occurrences(index, windows.select("passage", "words").distinct()), "occurrences")
    hits = (found.select("row", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
            .groupBy("row").agg(F.count("*").alias("n_hit")))
    items = (found.select("row", "passage").distinct().join(windows.select("passage", "item_id"), "passage")
             .select("row", F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items")))
    near = near_passages(index, benchmark).groupBy("row").agg(F.count("*").alias("n_near_items"))
    whole = index.where(F.col("term") == F.xxhash64(F.lit(END_OF_TEXT))).select("row", "doc_id", F.col("at").cast("long").alias("n_words"))
    result = whole.join(hits, "row", "left").join(items, "row", "left").join(near, "row", "left")
    ids = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return result.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
                         F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
                         F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"))
