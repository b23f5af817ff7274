"""The named corpus jobs and the pipeline on one small folder of tables."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from tests.llm.rows import by_key, documents, prose
from washlane.llm import jobs

ITEM, PASSAGE = prose(12, 900), prose(55, 901)
#: every fifth text holds a made-up insult and is labelled for it
TEXTS = {k: prose(40 + k % 9, k) + " you grumblewort" * (k % 5 == 0) for k in range(1, 60)}
TEXTS |= {60: None, 61: "", 62: TEXTS[1], 63: f"{prose(30, 63)} {ITEM} {prose(5, 64)}", 64: f"{PASSAGE} {prose(9, 65)}", 65: f"{prose(8, 66)} {PASSAGE}"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(k, int(k % 3 > 0), int(k % 5 == 0)) for k in range(1, 60)]
    documents(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (22, ITEM), (3, prose(15, 7_000))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_items_are_listed_by_hash(spark, folder):
    got = by_key(jobs.benchmark_leaks(spark, folder))
    assert [k for k, row in got.items() if row["contaminated"]] == [63] and got[63]["n_hit"] == 12
    assert (got[63]["n_items"], got[63]["items_sha256"]) == (2, sha("1,22")) and got[60]["items_sha256"] == sha("")


def test_kept_words_are_hashed(spark, folder):
    got = by_key(jobs.long_repeats(spark, folder))
    assert {k: row["n_removed"] for k, row in got.items() if row["n_removed"]} == {65: 55}
    assert got[65]["kept_sha256"] == sha(prose(8, 66)) and got[60]["kept_sha256"] == sha("") and got[1]["kept_sha256"] == sha(TEXTS[1])


def test_mix_takes_whole_documents(spark, folder):
    got = by_key(jobs.source_mix(spark, folder))
    assert all(row["taken"] == row["size"] for row in got.values())  # one source fills its own target
    assert got[60]["size"] == 0 and sum(row["taken"] for row in got.values()) == got[1]["source_size"]


def test_scores_name_the_rows_kept_from_training(spark, folder):
    toxicity, likelihood = by_key(jobs.toxicity_scores(spark, folder)), by_key(jobs.text_likelihoods(spark, folder))
    for k in TEXTS:
        assert toxicity[k]["held_out"] == (zlib.crc32(str(k).encode()) % 3 == 1) and likelihood[k]["held_out"] == (zlib.crc32(str(k).encode()) % 7 == 2)
        assert toxicity[k]["predicted"] == (toxicity[k]["score"] >= 0.7)


def test_pipeline_runs_all_stages(spark, folder):
    before = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in rows}
    assert 1 in kept and 62 not in kept  # the copy goes
    assert len([k for k in kept if k % 5]) > 40 and len([k for k in kept if k < 60 and not k % 5]) < 3
    ends = sorted((r["start"], r["start"] + r["n_tokens"]) for r in rows)
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:], strict=False))
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == before
