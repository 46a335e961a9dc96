"""Title documents on a small catalog made up for the test."""

from __future__ import annotations

from pyspark.sql import Row

from marquee import schemas
from marquee.plans.documents import title_documents, title_documents_job, write_documents


def test_documents_keep_order_repeats_and_unknown_people(spark, tmp_path):
    titles = spark.createDataFrame([("tt1", "movie", "One\ntwo", None, 0, 2001, None, None, "Drama,,Drama"),
                                    ("tt2", None, "Bare", None, None, None, None, None, None)], schemas.TITLES)
    ratings = spark.createDataFrame([("tt1", 7.1, 12)], schemas.RATINGS)
    crew = spark.createDataFrame([("tt1", "nm2,nm1,nm2", None), ("tt9", "nm1", "nm1")], schemas.CREW)
    names = spark.createDataFrame([("nm1", "Ann", None, None, None, None)], schemas.NAMES)
    principals = spark.createDataFrame([("tt1", 10, "nm1", "actor", ["A", None]), ("tt1", 2, "nm3", None, None)],
                                       schemas.PRINCIPALS)
    documents = title_documents(titles, ratings, crew, principals, names)
    write_documents(documents, f"{tmp_path}/documents")
    one, two = spark.read.schema(documents.schema).json(f"{tmp_path}/documents").orderBy("tconst").collect()
    ann, unknown = Row(nconst="nm1", primaryName="Ann"), Row(nconst="nm2", primaryName=None)
    assert (one.primaryTitle, one.numVotes, one.genres) == ("One\ntwo", 12, ["Drama", "", "Drama"])
    assert (one.directors, one.writers) == ([unknown, ann, unknown], [])
    assert [tuple(person) for person in one.principals] == [(2, "nm3", None, None, None),
                                                            (10, "nm1", "Ann", "actor", ["A", None])]
    assert tuple(two) == ("tt2", None, "Bare", None, None, None, [], [], [], [])


def test_one_document_per_title(spark, small):
    documents = title_documents_job(spark, small)
    assert documents.count() == spark.read.parquet(f"{small}/title_basics.parquet").count()


def test_documents_are_written_compressed(spark, tmp_path):
    write_documents(spark.range(3), f"{tmp_path}/documents")
    files = [path.name for path in (tmp_path / "documents").glob("part-*")]
    assert files and all(name.endswith(".json.gz") for name in files)
    assert sorted(row.value for row in spark.read.text(f"{tmp_path}/documents").collect()) == [
        '{"id":0}', '{"id":1}', '{"id":2}']
