"""Every stage of the corpus pipeline on odd rows, made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Further columns that have the names of columns which the operators add.
CLASHING = ["quality", "print", "id", "keep_id", "found", "digest", "component", "part"]
ITEM = "Which harbor did the grey ship leave before the long winter storm began? It left the old northern harbor at Velmoth."


def prose(draw, n):
    return " ".join("".join(draw.choices(["ka", "to", "mi", "ru", "sel", "an"], k=draw.randint(1, 3))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(8)
    rows = [(i, prose(draw, draw.randint(40, 90)), "aa", "s", 1) for i in range(150)]
    near = rows[5][1].replace(rows[5][1].split()[20], rows[5][1].split()[20].upper())
    rows += [(200, rows[3][1], "aa", "s", 1), (201, near, "aa", "t", 1), (202, f"{rows[7][1]} {ITEM} {rows[8][1]}", None, "s", 1)]
    rows += [(203, None, None, None, None), (204, "", "aa", None, 0), rows[9], (205, prose(draw, 20_000), None, "s", 1)]
    path = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", *(f"'mine' AS {c}" for c in CLASHING))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(150)] + [(203, 0, None), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_each_stage_drops_what_it_should_and_keeps_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = ids(docs)
    good = pipeline.good_documents(spark, docs, folder)
    assert len(good.collect()) > 140
    distinct = pipeline.distinct_documents(spark, docs, folder)
    # Document 200 repeats 3, 204 is as empty as 203, and 9 was delivered twice.
    assert ids(distinct) == sorted(set(everything) - {200, 204})
    dissimilar = pipeline.dissimilar_documents(spark, docs, folder)
    assert not {200, 201, 204} & set(ids(dissimilar)) and {3, 5, 203} <= set(ids(dissimilar))
    clean = pipeline.uncontaminated_documents(spark, docs, folder)
    assert ids(clean) == [i for i in everything if i != 202]
    for left in (good, distinct, dissimilar, clean):
        assert left.columns == docs.columns and {r.quality for r in left.select("quality").collect()} == {"mine"}


def test_whole_pipeline_and_empty_table(spark, folder, tmp_path):
    packed = pipeline.run(spark, folder).collect()
    assert packed and not {200, 201, 202, 204} & {r.doc_id for r in packed}
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
