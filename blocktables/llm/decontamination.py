"""Search for benchmark items in a corpus, so that no model is trained on what it is tested with.

1. Windows of exactly an item's length are laid over the documents wherever a shingle of the item
   lines up with one of the text. A window without a common shingle has no similarity at all, so
   nothing is missed.
2. Each window and item has a 128-bit SimHash of its weighted shingles. The fingerprints are cut into
   one block more than the search radius has bits, so two of them within the radius agree in one block.
3. The pairs found are verified by the exact weighted Jaccard similarity of their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktables.llm.storage import join_stored, numbered, stored
from blocktables.tables import read_table

WIDTH = 5
#: Fingerprints of texts with a similarity of 0.75 differ in 22 of 128 bits on average, with a deviation of about 4.
BITS, RADIUS = 128, 39
SIMILARITY = 0.75


def words(text: Column) -> Column:
    """Lower-case words; signs and white space only separate them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingles(own: Column) -> Column:
    """The hash of every run of `WIDTH` words, in order; empty for fewer words."""
    at = F.when(F.size(own) >= WIDTH, F.sequence(F.lit(1), F.size(own) - (WIDTH - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda k: F.xxhash64(*[F.get(own, k + (i - 1)) for i in range(WIDTH)]))


def weighted_shingles(own: Column) -> Column:
    """Distinct shingles with their number of letters: long words tell more than short ones."""
    at = F.sequence(F.lit(1), F.size(own) - (WIDTH - 1))
    return F.array_distinct(F.transform(at, lambda k: F.struct(
        F.xxhash64(*[F.get(own, k + (i - 1)) for i in range(WIDTH)]).alias("h"),
        sum((F.length(F.get(own, k + (i - 1))) for i in range(1, WIDTH)), F.length(F.get(own, k - 1))).alias("w"))))


def fingerprint(weighted: Column) -> Column:
    """The SimHash of weighted shingles as two 64-bit numbers."""
    def half(seed: int) -> Column:
        hashes = F.transform(weighted, lambda s: F.struct(F.xxhash64(s["h"], F.lit(seed)).alias("h"), s["w"].alias("w")))
        bit = lambda k: F.when(F.aggregate(hashes, F.lit(0), lambda total, s: total + s["w"] * (F.getbit(s["h"], k).cast("int") * 2 - 1)) > 0, F.lit(1)).otherwise(F.lit(0))
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, k: F.shiftleft(bits, 1).bitwiseOR(bit(k).cast("long")))
    return F.array(half(1), half(2))


def blocks(bits: str) -> Column:
    """(number, content) of `RADIUS` + 1 blocks of nearly equal length of a fingerprint column."""
    half = (RADIUS + 1) // 2
    edge = lambda k: f"cast(({k}) * {BITS // 2} div {half} as int)"
    start, end = edge(f"n % {half}"), edge(f"n % {half} + 1")
    return F.expr(f"""transform(sequence(0, {2 * half - 1}), n -> struct(n as block,
        shiftrightunsigned({bits}[cast(n div {half} as int)], {start}) & (shiftleft(1L, {end} - {start}) - 1) as content))""")


def similarity(a: Column, b: Column) -> Column:
    weight = lambda own: F.aggregate(own, F.lit(0).cast("long"), lambda total, s: total + s["w"])
    return weight(F.array_intersect(a, b)) / weight(F.array_union(a, b))


def find_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(id, item id, `start`, `n_words`, `similarity`) of every item found in a document, at its best place.

    `start` counts the document's words before the window. Items with fewer than five words hold no
    shingle and are never found, as are null and empty texts. Rows without an id are skipped. Of rows that
    repeat an id, the best window of any is given. Ties go to the first place.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null and text is not null")
    wanted = items.select(F.col(item_column).alias("item"), words(F.col(item_text_column).cast("string")).alias("own")).where(F.size("own") >= WIDTH)
    wanted = stored(wanted.select("item", F.size("own").alias("n"), shingles(F.col("own")).alias("shingles"), weighted_shingles(F.col("own")).alias("weighted")).withColumn(
        "bits", fingerprint(F.col("weighted"))), "items")
    anchors = stored(wanted.select("n", F.posexplode("shingles").alias("place", "h")).groupBy("h").agg(F.collect_set(F.struct("n", "place")).alias("anchors")), "anchors")
    entries = anchors.agg(F.coalesce(F.sum(F.size("anchors")), F.lit(0))).first()[0]
    own = texts.select("id", words(F.col("text")).alias("own"))
    at = own.select("id", F.size("own").alias("size"), F.posexplode(shingles(F.col("own"))).alias("at", "h"))
    # Near a document's ends the window is moved inside.
    hits = join_stored(at, anchors, "h", entries=entries).select("id", "at", "size", F.explode("anchors").alias("a")).select(
        "id", F.col("a.n").alias("n"), F.greatest(F.lit(0), F.least(F.col("at") - F.col("a.place"), F.col("size") - F.col("a.n"))).alias("start"))
    places = stored(hits.distinct().groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("places")), "places")
    entries = places.agg(F.coalesce(F.sum(F.size("places")), F.lit(0))).first()[0]
    windows = join_stored(texts, places, "id", entries=entries).select("id", words(F.col("text")).alias("own"), "places").select(
        "id", F.explode(F.transform("places", lambda p: F.struct(
            p["start"].alias("start"), p["n"].alias("n"), F.slice("own", p["start"] + 1, p["n"]).alias("own")))).alias("p")).select("id", "p.*").where(F.size("own") >= WIDTH)
    windows = stored(windows.select("id", "start", "n", weighted_shingles(F.col("own")).alias("weighted")).withColumn("bits", fingerprint(F.col("weighted"))), "windows")
    index = wanted.select("item", "n", F.col("bits").alias("item_bits"), F.explode(blocks("bits")).alias("b"))
    near = windows.select("id", "start", "n", "bits", F.explode(blocks("bits")).alias("b")).join(index, ["n", "b"]).where(
        F.bit_count(F.col("bits")[0].bitwiseXOR(F.col("item_bits")[0])) + F.bit_count(F.col("bits")[1].bitwiseXOR(F.col("item_bits")[1])) <= RADIUS)
    pairs = near.select("id", "start", "n", "item").distinct().join(windows.select("id", "start", "n", "weighted"), ["id", "start", "n"]).join(
        wanted.select("item", F.col("weighted").alias("item_weighted")), "item")
    found = pairs.withColumn("similarity", similarity(F.col("weighted"), F.col("item_weighted"))).where(F.col("similarity") >= SIMILARITY)
    best = found.groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("place"), "n")).alias("best"))
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_column), (-F.col("best.place")).cast("long").alias("start"),
                       F.col("best.n").cast("long").alias("n_words"), F.col("best.similarity").alias("similarity"))


def clean_documents(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents in which no item is found, with all their columns. Each row is judged by its own text, whatever its id."""
    rows = numbered(docs)
    leaks = find_items(rows.select("number", F.col("doc")[text_column].alias("text")), items, "number").select("number").distinct()
    return join_stored(rows, stored(leaks, "leaks"), "number", "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The items of `benchmark` that occur in `documents`."""
    return find_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
