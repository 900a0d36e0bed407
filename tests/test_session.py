from pyspark.sql import SparkSession

from farelake.session import build_session, side_session
from tests.support.compare import settings

CODEC = "spark.sql.parquet.compression.codec"


def test_explicit_config_overrides_recommended_default(spark):
    assert spark.conf.get(CODEC) == "zstd"
    with settings(spark, {CODEC: "snappy"}):
        assert build_session().conf.get(CODEC) == "snappy"


def test_side_session_inherits_config_without_modifying_parent(spark):
    parent_conf = {"spark.sql.shuffle.partitions": "3", "fs.example.endpoint": "near"}
    with settings(spark, parent_conf):
        before = spark.conf.getAll
        with side_session(spark, {CODEC: "gzip"}) as child_session:
            assert (
                child_session.conf.getAll.items()
                >= {**parent_conf, CODEC: "gzip"}.items()
            )
            assert spark.conf.getAll == before


def test_side_session_restores_active_session_on_exit(spark):
    with side_session(spark, {}) as child_session:
        child_session.createDataFrame([], "id int")
    assert SparkSession.active() is spark
