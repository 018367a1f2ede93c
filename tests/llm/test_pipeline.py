"""The corpus pipeline on small tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlens.llm.jobs import read


def test_stages_keep_the_columns_and_only_remove(spark, small):
    docs = read(spark, small, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).cache()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert mixed.where("taken <= 0").count() == 0 and mixed.count() > 0


def test_run_on_odd_rows(spark, odd):
    got = corpus_pipeline.run(spark, odd)
    assert got.count() > 0


def test_documents_are_judged_one_by_one(spark, tmp_path):
    """Unrelated texts that share an id or have none all stay; made-up texts."""
    text = lambda seed: " ".join(random.Random(seed).choice("abcdefgh") * random.Random(seed + i).randint(1, 9) for i in range(50))
    rows = [(i, text(1000 * n), "en", "web", 9) for n, i in enumerate([1, 1, 1, None, None, 2])]
    docs = odd_documents(spark, tmp_path, rows)
    for name, stage in corpus_pipeline.STAGES[1:]:
        kept = stage(spark, docs, str(tmp_path))
        assert sorted(r.text for r in kept.collect()) == sorted(r[1] for r in rows) or name == "source mix", name
        if name == "source mix":
            assert {r.doc_id for r in kept.collect()} == {1, 2, None}
    passage = " ".join(f"w{i * i}" for i in range(60))
    shared = [(i, f"{text(7000 * i + 7)} {passage} {text(9000 * i + 9)}", "en", "web", 9) for i in (1, 2)]
    (cut := tmp_path / "cut").mkdir()
    docs = odd_documents(spark, cut, shared)
    left = corpus_pipeline.cut_repeated_strings(spark, docs, str(cut)).collect()
    assert len(left) == 2 and all("w100 w121" not in r.text and len(r.text) > 100 for r in left)


# Columns of results and of intermediate steps, here already taken by the input.
TAKEN = ["taken", "size", "target", "predicted", "score", "component_id", "contaminated", "n_removed", "n_words", "kept", "copy"]


def odd_documents(spark, folder, rows):
    """Made-up documents with clashing extra columns, and two other tables."""
    shape = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, shape).withColumns({c: F.lit("?") for c in TAKEN})
    labels = [(i, i % 2, 0) for i in range(40)] if rows else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("b1", "one two three four five six seven eight nine ten eleven"), ("b2", None), (None, "")]
    spark.createDataFrame(items if rows else [], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_every_stage_takes_odd_documents(spark, tmp_path, name, stage):
    words = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()
    rng = random.Random(3)
    texts = [" ".join(rng.choice(words) + str(rng.randint(0, 99)) for _ in range(60)) + (" &&& $$$" * 9) * (i % 2 == 0) for i in range(40)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    rows += [rows[1], (None, texts[3] + " end", None, None, None), (41, None, None, None, None), (42, "", "en", None, 0)]
    rows += [(43, "long " * 50_000, None, "web", 250_000), (44, "now one two three four five six seven eight nine ten eleven", "en", "web", 60)]
    docs = odd_documents(spark, tmp_path, rows)
    got = stage(spark, docs, str(tmp_path))
    got.write.parquet(f"{tmp_path}/out")
    assert got.columns[: len(docs.columns)] == docs.columns or name == "source mix"
    ids = [r.doc_id for r in spark.read.parquet(f"{tmp_path}/out").collect()]
    assert 17 in ids and set(ids) <= {r[0] for r in rows}
    assert (44 in ids) == (name != "benchmark passages") or name == "quality classifier"


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_every_stage_takes_an_empty_table(spark, tmp_path, name, stage):
    docs = odd_documents(spark, tmp_path, [])
    assert stage(spark, docs, str(tmp_path)).count() == 0
