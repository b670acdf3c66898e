"""Each stage of the corpus pipeline, and all of them together, on a few made-up documents."""

import glob
import os
import random
import time

import pytest
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe

import corpus_pipeline
from strata.llm.corpus_queries import tokenizer_file
from strata.llm.staging import SHUFFLE_CLEANUP, staged
from strata.session import checkpoint_dir

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _id string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.choice([1, 2, 3, 4]))) for _ in range(n))


CLEAN = {i: prose(i, 90) + ".\n" + prose(100 + i, 60) + "." for i in range(1, 31)}
BENCHMARK = prose(900, 40)


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("b1", BENCHMARK), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    copy = CLEAN[3].replace("\n", " ") + " again"
    texts = [*CLEAN.items(), (50, "too short"), (51, None), (52, copy), (53, prose(70, 50) + " " + BENCHMARK)]
    table(spark, texts).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize("name,extra,gone", [
    ("quality rules", [(50, "too short"), (51, None), (52, "")], {50, 51, 52}),
    ("near duplicates", [(50, CLEAN[3] + " again"), (51, None), (52, None)], {50}),
    ("benchmark decontamination", [(50, prose(70, 50) + " " + BENCHMARK), (51, None)], {50}),
])
def test_stage_drops_only_what_it_is_for(spark, folder, name, extra, gone):
    docs = table(spark, [*CLEAN.items(), *extra])
    left = STAGES[name](spark, docs, folder)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({*CLEAN, *(i for i, _ in extra)} - gone)


def test_lines_that_come_again_are_cut_out(spark, folder):
    repeated, own = CLEAN[3].split("\n")[0], prose(71, 40)
    docs = table(spark, [*CLEAN.items(), (50, f"{own}\n{repeated}"), (51, repeated), (52, None)])
    left = {r["doc_id"]: r for r in STAGES["line dedup"](spark, docs, folder).collect()}
    assert {i: left[i]["text"] for i in CLEAN} == CLEAN
    assert (left[50]["text"], left[50]["n_chars"]) == (own, len(own))
    assert 51 not in left and left[52]["text"] is None


def test_whole_pipeline_leaves_clean_documents_and_their_ids(spark, folder):
    ranks = load_tiktoken_bpe(tokenizer_file("byte_bpe_50k.tiktoken"))
    before = set(glob.glob(os.path.join(checkpoint_dir(spark).removeprefix("file:"), "*")))
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == set(CLEAN)
    text = {number: piece for piece, number in ranks.items()}
    assert all(b"".join(text[i] for i in found[d]["ids"]).decode() == CLEAN[d] for d in CLEAN)
    made = {os.path.basename(p).rsplit("-", 1)[0] for p in set(glob.glob(os.path.join(checkpoint_dir(spark).removeprefix("file:"), "*"))) - before}
    assert made == {"tokens"}


def test_staging_deletes_what_it_shuffled(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {name for name in str(disk.getAllFiles().mkString(" ")).split() if "shuffle_" in name}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    table = staged(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    for _ in range(50):  # they are deleted in the background
        if not files() - before:
            break
        time.sleep(0.2)
    assert not files() - before
    assert table.count() == 10 and spark.conf.get(SHUFFLE_CLEANUP, None) == setting
