"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language's dictionary is a sample
of its texts, used by zstandard as raw content; the smallest output names the language, and the
margin over the next smallest tells how sure that is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktables.llm.words import slices
from blocktables.tables import read_table

#: A dictionary holds up to so many texts, and of each up to so many characters.
SAMPLES, SAMPLE_CHARS = 48, 4000
#: Texts are compressed in pieces of this size. In a longer one the text itself would soon be the better dictionary.
PIECE = 8192
#: A shorter text is written twice. Else zstandard could find no saving in it, and store it as it is for every language.
SHORT = 300
#: Matches of four bytes count, since word parts tell languages apart.
SETTINGS = dict(strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=18, hash_log=17, chain_log=17, search_log=3,
                write_content_size=0)
#: A prediction is rejected if the next language compresses nearly as well.
LEAST_MARGIN = 0.01
_OTHER = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """The words of a text in lower case; without signs, digits and line ends, which tell nothing of its language."""
    return _OTHER.sub(" ", (text or "").lower()).strip()


def language_dictionaries(labelled: DataFrame, samples: int = SAMPLES) -> dict[str, bytes]:
    """Per language, the first words of `samples` of its texts, chosen by a hash of their content and joined."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("h"))
    chosen = usable.withColumn("k", F.row_number().over(Window.partitionBy("lang").orderBy("h", "text"))).where(F.col("k") <= samples)
    excerpt = F.substring(F.regexp_replace("text", r"[^\p{L}\p{M}]+", " "), 1, SAMPLE_CHARS).alias("text")
    texts: dict[str, list[str]] = {}
    for row in sorted(chosen.select("lang", "k", excerpt).collect()):
        texts.setdefault(row["lang"], []).append(letters(row["text"]))
    return {lang: "\n".join(own).encode() for lang, own in texts.items()}


def _classify(shared):
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors, settings = [], zstandard.ZstdCompressionParameters(**SETTINGS)
        for lang, content in sorted(shared.value.items()):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            compressors.append((lang, zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)))
        for batch in slices(batches):
            langs, scores = [], []
            for text in map(letters, batch["text"].to_pylist()):
                if not compressors or not text:
                    langs.append("und")
                    scores.append(0.0)
                    continue
                data = (text if len(text) >= SHORT else f"{text} {text}").encode()
                pieces = [data[k:k + PIECE] for k in range(0, len(data), PIECE)]
                sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors)
                langs.append(sizes[0][1])
                scores.append(1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])
    return classify


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, `lang_pred`, `score` (the share that the best language saves over the next) and `accepted`.

    `und` and 0 mean that the text is null or has no letter, or that no language is known. Equally small
    outputs go to the language that is first by name, are scored 0 and not accepted. Rows are judged one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(_classify(shared), f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed(
        "id", id_column).withColumn("accepted", (F.col("lang_pred") != "und") & (F.col("score") >= LEAST_MARGIN))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each of `documents`; every fourth one by a hash of its id is held out from learning."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, language_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
