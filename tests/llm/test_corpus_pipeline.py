"""The stages of the corpus pipeline on small tables. All texts and credentials are made up for the tests."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfline.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string"
VOCABULARIES = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["sch", "ung", "eit", "ver"]}


def passage(rng, lang, n=60):
    return " ".join("".join(rng.choices(VOCABULARIES[lang], k=3)) for _ in range(n))


@pytest.fixture()
def folder(spark, scratch_dir):
    rng = random.Random(1)
    texts = [passage(rng, lang) for lang in ("aa", "bb") * 20]
    rows = [(i, text, ("aa", "bb")[i % 2], "s", len(text), "x") for i, text in enumerate(texts)]
    item = passage(rng, "aa", 40)
    rows += [(100, texts[0], "aa", "t", 1, None), (100, passage(rng, "aa"), None, "t", 1, None),
             (None, f"{passage(rng, 'aa', 20)} {item}", "aa", None, 1, None), (None, passage(rng, "bb"), "bb", None, 1, None),
             (101, f"{passage(rng, 'bb')} password = hunter22", "bb", "t", 1, None),
             (102, None, "aa", "t", 0, None), (103, "12 !?", "aa", "t", 5, None), rows[3]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_stages_drop_only_what_they_name(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    got = docs.toPandas()
    texts = got["text"].tolist()
    assert len(texts) == len(set(texts)) == 40 + 3
    assert set(range(1, 40)) <= set(got["doc_id"].dropna())
    assert got["doc_id"].isna().sum() == 1 and (got["doc_id"] == 100).sum() in (1, 2)
    masked = got[got["doc_id"] == 101]["text"].iloc[0]
    assert masked.endswith("[ASSIGN]") and "hunter22" not in masked


def test_result_follows_the_mix(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    plan = mix_sources(docs, carry=("doc_id", "source")).toPandas()
    got = corpus_pipeline.run(spark, folder).toPandas()
    assert got["position"].is_monotonic_increasing
    assert sorted(got["position"]) == sorted(p for positions in plan["positions"] for p in positions)
    assert (got["words"] == got["text"].str.split().str.len()).all()
    wanted = plan.groupby(plan["source"].fillna("none"))["target"].first().astype(int)
    assert got.groupby(got["source"].fillna("none"))["words"].sum().to_dict() == wanted[wanted > 0].to_dict()
    assert len(got) > len(plan)


def test_no_documents(spark, folder, scratch_dir):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_python_tasks_take_few_long_texts_at_a_time(spark, folder, stage):
    session = spark.newSession()
    stage(session, session.read.parquet(f"{folder}/documents.parquet"), folder)

    def characters(batches):
        for batch in batches:
            yield pd.DataFrame({"characters": [batch["text"].str.len().sum()]})

    length = 1 << 18
    texts = session.range(0, 64, 1, 1).select(F.repeat(F.lit("x"), F.lit(length)).alias("text"))
    taken = texts.mapInPandas(characters, "characters long").toPandas()["characters"]
    assert taken.sum() == 64 * length
    assert taken.max() <= corpus_pipeline.BATCH + length


def test_a_limit_of_the_session_is_kept(spark):
    session = spark.newSession()
    session.conf.set(corpus_pipeline.BATCH_SETTING, "1m")
    corpus_pipeline.bound_batches(session)
    assert session.conf.get(corpus_pipeline.BATCH_SETTING) == "1m"
