"""Wrappers around PySpark's private JVM APIs.

These APIs are not stable across PySpark versions, so they are isolated here. Review this module
when upgrading.
"""

import io
import zipfile
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for `path`, using the session's configuration."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def get_checkpoint_path(df: DataFrame) -> str:
    """Return the storage path of a DataFrame produced by `DataFrame.checkpoint`."""
    return df._jdf.logicalPlan().rdd().getCheckpointFile().get()


def partition_count(df: DataFrame) -> int:
    """Return a checkpoint's partition count without planning a conversion to Python rows."""
    return df._jdf.logicalPlan().rdd().getNumPartitions()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame. For a plain scan, it is the total file size."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """`spark.sql.files.maxPartitionBytes` in bytes."""
    return spark._jconf.filesMaxPartitionBytes()


def materialize_shuffle(df: DataFrame) -> DataFrame:
    """Eagerly run the shuffle stages of `df` so that later actions reuse the shuffle files.

    No data is copied, all actions see the same partitions, and lost shuffle files are recomputed.
    """
    spark, jdf = df.sparkSession, df._jdf
    rdd = jdf.queryExecution().toRdd()
    materialized_jdf = spark._jsparkSession.internalCreateDataFrame(
        rdd, jdf.schema(), False
    )
    return DataFrame(materialized_jdf, spark)


def parse_text_column(
    df: DataFrame, file_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Parse a single-column DataFrame as CSV or JSON in the JVM, avoiding a Python round trip."""
    spark = df.sparkSession
    dataset = getattr(df._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(
        getattr(spark.read.options(**options)._jreader, file_format)(dataset), spark
    )


class JavaObject:
    """Proxy for a JVM object that converts method arguments and results to and from Java types."""

    def __init__(self, spark: SparkSession, handle):
        self._spark, self._handle = spark, handle

    def __getattr__(self, method: str) -> Callable:
        def call(*args):
            result = getattr(self._handle, method)(*map(_to_java, args))
            class_name = result.getClass().getSimpleName()
            if class_name == "Dataset":
                return DataFrame(result, self._spark)
            return (
                Column(result)
                if class_name == "Column"
                else JavaObject(self._spark, result)
            )

        return call


def _to_java(value):
    match value:
        case SparkSession():
            return value._jsparkSession
        case DataFrame():
            return value._jdf
        case Column():
            return value._jc
        case JavaObject():
            return value._handle
    return value


def load_java(
    spark: SparkSession, class_name: str, source: str, jar_path: str
) -> JavaObject:
    """Compile a Java class with Spark's bundled Janino compiler and return an instance.

    No JDK or build step is required. The class is distributed to executors through `jar_path`,
    which must not already exist and must be on shared storage.
    """
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(source)
    file_system, jvm_path = hadoop_path(spark, jar_path)
    stream = file_system.create(jvm_path, False)
    try:
        stream.write(_build_jar(compiler.getBytecodes()))
    finally:
        stream.close()
    spark._jsc.addJar(file_system.makeQualified(jvm_path).toUri().toString())
    return JavaObject(
        spark, compiler.getClassLoader().loadClass(class_name).newInstance()
    )


def _build_jar(classes: Mapping[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as jar:
        for name, bytecode in classes.items():
            jar.writestr(f"{name.replace('.', '/')}.class", bytecode)
    return buffer.getvalue()
