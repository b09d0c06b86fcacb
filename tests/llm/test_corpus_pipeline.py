"""The whole pipeline over a small made-up corpus with repeated ids, repeated rows and rows without ids."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, number long, doc string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice(["the", "an", "er", "in", "or"]) for _ in range(rng.randint(1, 3))) for _ in range(n))
    good = [prose(60) for _ in range(60)]
    item = prose(30)
    texts = [(k, t) for k, t in enumerate(good)]
    texts += [(3, good[3]), (3, good[3]), (4, good[9]), (None, good[5]), (5, prose(60)), (5, prose(60)), (None, prose(60)), (None, prose(60))]
    near = good[7].split()
    near[0] = "changed"
    texts += [(7, " ".join(near)), (8, " ".join(near)), (9, f"{prose(20)} {item} {prose(20)}"), (None, None), (70, ""), (71, " \n")]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, t, "en", "host", 0, 1, "clash") for k, t in texts], DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_every_distinct_text_stays_once(spark, tables, monkeypatch):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    given = {r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        if name == "drop copies":
            assert sorted(r["text"] or "" for r in docs.collect()) == sorted({t or "" for t in given})
    left = [r["text"] for r in docs.collect() if (r["text"] or "").strip()]
    near = {t for t in given if t and t.startswith("changed")}
    leaked = {t for t in given if t and len(t.split()) == 70}
    assert len(leaked) == len(near) == 1
    assert len(left) == len(set(left)) and set(left) | near | leaked == {t for t in given if t and t.strip()} and not leaked & set(left)


def test_packed_documents_are_good_distinct_and_clean(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    starts = packed.where("start = 0").collect()
    # 60 good texts, one of which has a near copy, and four more that no or another row's id names.
    assert 60 <= len(starts) <= 64 and sum(r["doc_id"] is None for r in starts) >= 2


def test_empty_tables_pass_all_stages(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
