"""Session helpers and table folders: checkpoint root, scoped settings, publishing, versions."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import functions as F

from marquee.session import checkpoint_root, discard, fresh_folder, materialize, sql_conf
from marquee.sources import tables


def _local(path: str) -> str:
    return path.replace("file:", "")


def test_checkpoint_root_is_reused(spark):
    root = checkpoint_root(spark)
    assert root and checkpoint_root(spark) == root
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a != b and a.startswith(root)


def test_sql_conf_restores_previous_values(spark):
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    before = spark.conf.get(key, None)
    with sql_conf(spark, {key: "4321"}):
        assert spark.conf.get(key) == "4321"
    assert spark.conf.get(key, None) == before


def test_materialize_and_discard(spark):
    df, path = materialize(spark.range(10))
    assert df.count() == 10 and os.path.exists(_local(path))
    discard(spark, path)
    assert not os.path.exists(_local(path))


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes], "rows": [batch.num_rows]})

    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("long text "), 400).alias("text"))
    got = materialize(texts.mapInArrow(sizes, "size bigint, rows bigint"))[0].collect()
    assert sum(r.rows for r in got) == 4000 and max(r.size for r in got) < 6_000_000


def test_publish_replaces_and_keeps_previous(spark):
    out = fresh_folder(spark, "publish")
    final = f"{out}/report"
    tables.publish(spark, spark.range(3), final)
    tables.publish(spark, spark.range(5), final)
    assert spark.read.parquet(final).count() == 5
    previous = os.listdir(_local(f"{out}/_previous"))
    assert len(previous) == 1
    assert spark.read.parquet(f"{out}/_previous/{previous[0]}").count() == 3


def test_versions_are_ordered_and_complete(spark):
    root = fresh_folder(spark, "versions")
    assert tables.latest_version(spark, root) is None
    first = tables.write_version(spark.range(2), root)
    second = tables.write_version(spark.range(4), root)
    os.makedirs(_local(f"{root}/{tables.VERSION_PREFIX}99999999T999999999999-unfinished"))
    assert tables.committed_versions(spark, root) == [first, second]
    assert tables.read_latest(spark, root).count() == 4
