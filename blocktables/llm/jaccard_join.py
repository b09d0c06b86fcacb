"""Near-duplicate documents: an n-gram Jaccard join over size-banded tiles.

1. Every document becomes a set of hashed shingles. Equal sets are one set from here on.
2. Sets that agree in one of 55 groups of four minima of random orders may be similar. Two sets of
   similarity 0.75 miss each other in all 55 groups with probability (1 - 0.75^4)^55, below 1e-9.
3. The candidates around one leader are cut into tiles of neighbouring sizes and bounded volume, and
   each pair of tiles is a task of its own, so that no large family of copies meets in one task.
4. In a tile, a set whose shingles are mostly its own is done. For the others, bit counts of bitmaps bound
   each overlap from above. Only pairs that can reach the threshold have their sorted arrays intersected,
   and only if no earlier link connects them.
5. The links' connected components are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktables.llm.components import components
from blocktables.llm.storage import join_stored, numbered, stored
from blocktables.llm.words import mix, shingle_hashes, slices, word_hashes
from blocktables.tables import read_table

BANDS, MINIMA = 55, 4
TILE_SETS, TILE_SHINGLES = 1024, 1 << 20
_ORDERS = mix(np.arange(1, BANDS * MINIMA + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    hashes, offsets = shingle_hashes(*word_hashes(texts), width)
    return [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """For every non-empty set a row of `BANDS` keys; similar sets agree in at least one."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        for order in _ORDERS[band * MINIMA:(band + 1) * MINIMA]:
            keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(values * order, starts) + np.uint64(band))
    return keys


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"], width)
            full = [k for k, s in enumerate(sets) if len(s)]
            bands: list = [None] * len(sets)
            if full:
                for k, keys in zip(full, band_keys([sets[k] for k in full]).view(np.int64)):
                    bands[k] = keys
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set_key", "bands"])
    return sign


def _placed_sets(width: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 22):
            sets = shingle_sets(batch["text"], width)
            for row, (own, tasks) in enumerate(zip(sets, batch["tasks"].to_pylist())):
                data = own.tobytes()
                for k in range(0, len(tasks), 64):
                    part = tasks[k:k + 64]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(part, pa.int64()), pa.array([batch["id"][row].as_py()] * len(part), pa.int64()),
                        pa.array([data] * len(part), pa.binary())], ["task", "id", "shingles"])
    return place


def tile_links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a tile whose similarity reaches `percent`, directly or through others."""
    order = sorted(range(len(sets)), key=lambda k: (len(sets[k]), ids[k]))
    ids, sets = [ids[k] for k in order], [sets[k] for k in order]
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, which, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Frequent shingles get a bit of their own, the others share the upper half; those of a single set need none.
    half = 1 << max(5, min(13, int(2 * sizes[-1] - 1).bit_length()))
    bits = np.empty(len(uses), dtype=np.int64)
    bits[np.argsort(-uses, kind="stable")] = np.arange(len(uses))
    bits = np.where(bits < half, bits, half + bits % half)
    common = uses[which] > 1
    shared = np.bincount(rows[common], minlength=len(sets))
    flags = np.zeros((len(sets), 2 * half), dtype=bool)
    flags[rows[common], bits[which[common]]] = True
    maps = np.packbits(flags, axis=1).view(np.uint64)
    hidden = shared - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    able = 100 * shared >= percent * sizes
    group, links = np.arange(len(sets)), []
    for a in np.flatnonzero(able):
        end = int(np.searchsorted(sizes, 100 * sizes[a] // percent, side="right"))
        rest = a + 1 + np.flatnonzero(able[a + 1:end] & (group[a + 1:end] != group[a]))
        bound = np.bitwise_count(maps[a] & maps[rest]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden[rest])
        for b in rest[100 * bound >= percent * (sizes[a] + sizes[rest] - bound)]:
            if group[a] == group[b]:
                continue
            at = np.minimum(np.searchsorted(sets[b], sets[a]), len(sets[b]) - 1)
            overlap = int(np.count_nonzero(sets[b][at] == sets[a]))
            if 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap):
                links.append((ids[a], ids[b]))
                group[group == group[b]] = group[a]
    return links


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done():
            if len(held) < 2:
                return
            links = tile_links(list(held), list(held.values()), percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

        task, held = None, {}
        for batch in batches:
            for now, own, shingles in zip(batch["task"].to_pylist(), batch["id"].to_pylist(), batch["shingles"]):
                if now != task:
                    yield from done()
                    task, held = now, {}
                held[own] = np.frombuffer(shingles.as_py(), np.uint64)
        yield from done()
    return compare


def _tasks(members: DataFrame) -> DataFrame:
    """(id, tasks): the tile pairs in which each set is compared, for `members` (leader, id, n)."""
    size = [F.count(F.lit(1)).alias("sets"), F.sum("n").alias("volume")]
    groups = members.groupBy("leader").agg(*size, F.min("n").alias("least"))
    fits = (F.col("sets") <= TILE_SETS) & (F.col("volume") <= TILE_SHINGLES)
    # Similar sets differ in size by a third at most, so they share one of two neighbouring bands. Bands start at the
    # group's smallest set, so that sets of about one size are in one tile only.
    band = F.floor(F.log(F.col("n") / F.col("least")) / F.log(F.lit(1.34)))
    tiles = F.when(fits | (band == 0), F.array(F.lit(0).cast("long"))).otherwise(F.array(band - 1, band))
    tiled = members.join(groups, "leader").select("leader", "id", "n", F.explode(tiles).alias("tile"))
    parts = F.greatest(F.ceil(F.col("sets") / TILE_SETS), F.ceil(F.col("volume") / TILE_SHINGLES))
    placed = tiled.join(tiled.groupBy("leader", "tile").agg(*size).where("sets > 1"), ["leader", "tile"]).withColumn("parts", parts)
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    return placed.select("leader", "tile", "id", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")).groupBy("id").agg(
        F.collect_set(F.xxhash64("leader", "tile", F.least("own", "other"), F.greatest("own", "other"))).alias("tasks"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                    percent: int = 75) -> DataFrame:
    """One row per document: its id, `n_shingles`, and `component_id`, the smallest id that links reach.

    Two documents link when their shingle sets' intersection is at least `percent` of the union. Texts
    without words (null, empty, white space) have no shingles and link with nothing. Equal texts link.
    Rows that repeat an id are one node: all of them get the component that any of them reaches. A row
    without an id forms no link and has no component unless its equal has one. Other columns are ignored.
    `percent` can't be below 75, since candidates are chosen for that similarity.
    """
    if percent < 75:
        raise ValueError("similarities below 75 percent aren't searched for")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signatures(width), "id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    firsts = stored(signed.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first"), F.max("n_shingles").alias("n")), "sets")
    keys = signed.join(firsts.select(F.col("first").alias("id"), "set_key", "n"), ["id", "set_key"]).select("id", "n", F.explode("bands").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last").select("key", "leader")
    members = stored(keys.join(leaders, "key").select("leader", "id", "n").distinct(), "members")
    tasks = stored(_tasks(members), "tasks")
    entries = tasks.agg(F.coalesce(F.sum(F.size("tasks")), F.lit(0))).first()[0]
    candidates = join_stored(texts, tasks.select("id"), "id", "left_semi")
    placed = join_stored(candidates, tasks, "id", entries=entries).select("id", "text", "tasks").mapInArrow(
        _placed_sets(width), "task long, id long, shingles binary")
    links = placed.repartition("task").sortWithinPartitions("task").mapInArrow(_compare(percent), "a long, b long")
    reached = components(links).select(F.col("node").alias("first"), "component")
    found = firsts.join(reached, "first", "left").select("set_key", F.coalesce("component", "first").alias("component"))
    return signed.drop("bands").join(found, "set_key", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of the `documents` table."""
    return near_duplicates(read_table(spark, tables, "documents"))


def keep_one_of_each(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The first document of each near-duplicate component, with all its columns. Ids play no part, and texts without words all stay."""
    rows = numbered(docs)
    copies = near_duplicates(rows.select("number", F.col("doc")[text_column].alias("text")), "number").where("number > component_id").select("number")
    return join_stored(rows, stored(copies, "near-copies"), "number", "left_anti").select("doc.*")
