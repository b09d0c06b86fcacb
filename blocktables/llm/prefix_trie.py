"""Which beginnings conversations share, as a trie of their turns.

Training or inference that handles a shared beginning once saves its tokens for all conversations but one. Identical
conversations collapse into one weighted sequence first, so that a conversation that makes up a third of the table
is followed once. Sequences that others continue are dropped by an anti-join, which leaves the trie's leaves; both kinds
hand their weights to their beginnings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blocktables.llm.storage import join_stored, stored

#: Conversation ids in one part of a list of ends.
PART = 10_000


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key of every beginning of each conversation, and the words from its last turn on."""
    for batch in batches:
        paths, words = [], []
        for turns in batch["turns"].to_pylist():
            turns = turns or []
            paths.append(list(accumulate((t["digest"] for t in turns), lambda key, own: hashlib.blake2b(key + own, digest_size=16).digest(), initial=b"")))
            rest = list(accumulate((t["words"] for t in reversed(turns)), initial=0))[:0:-1]
            words.append([rest[0] if rest else 0, *rest])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array([p[-1] for p in paths], pa.binary()), pa.array(paths, pa.list_(pa.binary())),
                                          pa.array(words, pa.list_(pa.int64()))], ["id", "end", "path", "words"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end in each.

    `turns` has the columns id, turn, role and text. Turns are ordered by number, nulls first; equal numbers are ordered by
    role and then by a hash of the text. Null roles and texts count as empty. `conversations` has the ids of conversations
    that may be without turns. Rows without an id belong to no conversation and are left out; other columns are ignored.
    Without conversations there are no nodes.

    A node is a distinct beginning: `node` (its key), `depth` (its turns; 0 is the root), `parent`, `conv_id` (the smallest
    of its conversations), `parent_conv_id`, `n_convs`, `n_children`, `n_leaves` and `saved_words`: the words of last turns in its
    subtree, each counted once less than there are conversations that share it. The ends are `node`, `part` and `conv_ids`, an
    ascending array; parts are ascending too and hold at most 10,000 ids. Of a conversation only fixed-size hashes meet in a task.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    own = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), "turn", text("role").alias("role"), F.regexp_count(text("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.unhex(F.sha2(F.concat(F.length(text("role")), F.lit(" "), text("role"), text("text")), 256)).alias("digest"))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "digest"))
    own = own.select("id", F.struct(place.alias("place"), "digest", "words").alias("own"))
    if conversations is not None:
        own = own.union(conversations.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), F.lit(None)))
    chats = own.groupBy("id").agg(F.array_sort(F.collect_list("own")).alias("turns")).mapInArrow(
        _follow, "id long, end binary, path array<binary>, words array<long>")
    chats = stored(chats, "conversations")
    ends = chats.groupBy(F.col("end").alias("node"), F.floor(F.col("id") / PART).alias("part")).agg(F.array_sort(F.collect_list("id")).alias("conv_ids"))

    sequences = stored(chats.groupBy("end").agg(F.count(F.lit(1)).alias("weight"), F.min("id").alias("first"), F.any_value("path").alias("path"),
                                                F.any_value("words").alias("words")), "sequences")
    # A node belongs to the longest sequence through it, which is a leaf and then owns all that follows on its path.
    begun = sequences.select("first", "weight", "path", "words", F.posexplode("path").alias("depth", "node"), F.size("path").alias("n")).groupBy(
        "node", "depth", F.when(F.col("depth") > 0, F.get("path", F.col("depth") - 1)).alias("parent")).agg(
        F.sum("weight").alias("n_convs"), F.min("first").alias("conv_id"), F.sum(F.col("weight") * F.get("words", F.col("depth"))).alias("all_words"),
        F.max(F.struct("n", "first")).alias("owner"), F.max(F.col("depth") + 1 < F.col("n")).alias("continued"))
    begun = stored(begun, "beginnings")
    leaves = sequences.join(begun.where("continued").select(F.col("node").alias("end")), "end", "left_anti").join(
        begun.groupBy(F.col("owner.first").alias("first")).agg(F.min("depth").alias("owned")), "first")
    shared = leaves.select("owned", "words", F.size("path").alias("n"), F.posexplode("path").alias("depth", "node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("n_leaves"), F.count_if((F.col("owned") <= F.col("depth") + 1) & (F.col("depth") + 1 < F.col("n"))).alias("n_children"),
        F.sum(F.get("words", F.greatest("depth", "owned"))).alias("distinct_words"))
    nodes = stored(begun.join(shared, "node").withColumn("saved_words", F.col("all_words") - F.col("distinct_words")), "nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return join_stored(nodes, parents, "parent", "left").select(
        "node", F.col("depth").cast("long").alias("depth"), "parent", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"), ends


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's text, whose parts follow one another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for now, text in zip(batch["node"].to_pylist(), batch["text"].to_pylist()):
            if now == node:
                digest.update(b",")
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = now, hashlib.sha256()
            digest.update(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([x for _, x in done], pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()], pa.string())], ["node", "ends_sha256"])


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, with a digest of the comma-joined ids of the conversations that end in each."""
    nodes, ends = prefix_trie(turns, conversations)
    lists = ends.select("node", "part", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("text"))
    digests = lists.repartition("node").sortWithinPartitions("node", "part").mapInArrow(_digest, "node binary, ends_sha256 string")
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
