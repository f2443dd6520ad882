import pytest
from pyspark.sql import functions as F

import corpus_pipeline

KIND = "doc_id long, text string, lang string, source string, n_chars long, score double, kept boolean, matches string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, sf0001):
    """A small corpus with odd rows: nulls in every column, no words, repeated rows, clashing columns."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    passage = spark.read.parquet(f"{sf0001}/benchmark.parquet").filter(F.length("text") > 200).first().text
    long = " ".join(f"word{k * k}" for k in range(60_000))
    odd = [
        (None, "a text without an id stays", None, None, None), (-1, None, None, None, None), (-2, "", "en", "s", 0), (-3, " \n", "en", None, 2),
        (-4, "one row that is here twice", "en", "s", 26), (-4, "one row that is here twice", "en", "s", 26), (-5, long, "en", "s", len(long)), (-6, long + " end", "en", "t", len(long) + 4),
        (-7, f"before it {passage} and behind it", "en", "s", 9),
    ]
    odd = spark.createDataFrame([(*r, 1.0, None, "m") for r in odd], KIND)
    docs.unionByName(odd, allowMissingColumns=True).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_every_stage_keeps_columns_and_odd_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns and [f.dataType for f in out.schema] == [f.dataType for f in docs.schema], name
        rows = [r.doc_id for r in out.select("doc_id").collect()]
        assert len(rows) <= docs.count() and {None, -1, -2, -3, -4, -5} - {-5, -6} <= set(rows), name
        if name == "near_duplicates":
            assert rows.count(-4) == 1 and len({-5, -6} & set(rows)) == 1
        assert (-7 in rows) == (name != "decontamination"), name


def test_the_whole_pipeline_returns_placements(spark, tables):
    out = corpus_pipeline.run(spark, tables)
    rows = {r.doc_id: r for r in out.collect()}
    docs = spark.read.parquet(f"{tables}/documents.parquet").count()
    assert 0.5 * docs < len(rows) < docs
    assert -7 not in rows and {None, -1, -4} <= set(rows) and len({-5, -6} & set(rows)) == 1
    assert all(r.placements for r in rows.values())


def test_empty_documents(spark, tables):
    empty = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0, name
