"""Per-file schemas for a DataFrame's Parquet input files. Spark itself either samples one file or merges all schemas.

Executors read only the file footers. The reads run in the JVM through the Hadoop FileSystem API
with the session's configuration, so this works on any storage that Spark can read.
"""

import json

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from askmill.session import shuffle_partitions

# Reading a footer takes one or two requests, so a batch of this size takes seconds on an object store.
FILES_PER_TASK = 64

# Config keys that control how Spark maps Parquet types to Spark SQL types.
_TYPE_SETTINGS = (
    "spark.sql.caseSensitive",
    "spark.sql.legacy.parquet.nanosAsLong",
    "spark.sql.parquet.binaryAsString",
    "spark.sql.parquet.inferTimestampNTZ.enabled",
    "spark.sql.parquet.int96AsTimestamp",
)

_PARQUET = "org.apache.parquet.hadoop"
_SPARK_PARQUET = "org.apache.spark.sql.execution.datasources.parquet"


def read_file_schemas(df: DataFrame) -> DataFrame:
    """Return a ``(path, schema)`` row per Parquet input file. Use ``parse_schema`` to deserialize ``schema``.

    A non-Parquet file fails the job with an error that names the file.
    """
    spark = df.sparkSession
    input_files = df.inputFiles()
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(input_files, pa.string())})
    )
    num_tasks = min(len(input_files) // FILES_PER_TASK + 1, shuffle_partitions(spark))
    return paths_df.repartition(num_tasks, "path").withColumn(
        "schema", _file_schema_column(spark, col("path"))
    )


def parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))


def _file_schema_column(spark: SparkSession, uri: Column) -> Column:
    """Build a column expression that reads a file's schema with the same JVM calls as Spark's Parquet reader."""
    java = _JavaCalls(spark)
    driver_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for key in _TYPE_SETTINGS:
        driver_conf.set(key, spark.conf.get(key))
    serializable_conf = java.constant(
        spark._jvm.org.apache.spark.util.SerializableConfiguration(driver_conf)
    )
    hadoop_conf = java.method(
        serializable_conf, "value", "org.apache.hadoop.conf.Configuration"
    )

    java_uri = java.static(
        "java.net.URI", "create", "java.net.URI", java.from_text(uri)
    )
    path = java.new("org.apache.hadoop.fs.Path", java_uri)
    metadata_class = f"{_PARQUET}.metadata.ParquetMetadata"
    metadata = java.static(
        f"{_PARQUET}.ParquetFileReader", "readFooter", metadata_class, hadoop_conf, path
    )
    schema = java.static(
        f"{_SPARK_PARQUET}.ParquetFileFormat",
        "readSchemaFromFooter",
        "org.apache.spark.sql.types.StructType",
        java.new(f"{_PARQUET}.Footer", path, metadata),
        java.new(f"{_SPARK_PARQUET}.ParquetToSparkSchemaConverter", hadoop_conf),
    )
    return java.to_text(java.method(schema, "json", "java.lang.String"))


class _JavaCalls:
    """Builds Catalyst expressions that call Java per row, like SQL's ``reflect`` but able to pass objects.

    Classes are specified by fully qualified name. The three boolean arguments to ``Invoke`` and ``StaticInvoke``
    are ``propagateNull``, ``returnNullable`` and ``isDeterministic``.
    """

    def __init__(self, spark: SparkSession):
        self._session = spark._jsparkSession
        self._jvm = spark._jvm
        self._sql = self._jvm.org.apache.spark.sql
        self._objects = self._sql.catalyst.expressions.objects

    def constant(self, value: JavaObject) -> JavaObject:
        return self._sql.catalyst.expressions.Literal.fromObject(value)

    def from_text(self, column: Column) -> JavaObject:
        return self.method(
            self._session.expression(column._jc), "toString", "java.lang.String"
        )

    def to_text(self, java_string: JavaObject) -> Column:
        string_type = self._sql.types.DataTypes.StringType
        utf8_string = self._static(
            "org.apache.spark.unsafe.types.UTF8String",
            "fromString",
            string_type,
            java_string,
        )
        return Column(self._sql.classic.ExpressionUtils.column(utf8_string))

    def new(self, class_name: str, *args: JavaObject) -> JavaObject:
        signature = self._class(class_name), self._list(*args), self._list()
        return self._objects.NewInstance(
            *signature, True, self._type(class_name), self._jvm.scala.Option.empty()
        )

    def method(self, target: JavaObject, name: str, return_type: str) -> JavaObject:
        return self._objects.Invoke(
            target,
            name,
            self._type(return_type),
            self._list(),
            self._list(),
            True,
            True,
            True,
        )

    def static(
        self, class_name: str, name: str, return_type: str, *args: JavaObject
    ) -> JavaObject:
        return self._static(class_name, name, self._type(return_type), *args)

    def _static(
        self, class_name: str, name: str, return_type: JavaObject, *args: JavaObject
    ) -> JavaObject:
        signature = (
            self._class(class_name),
            return_type,
            name,
            self._list(*args),
            self._list(),
        )
        return self._objects.StaticInvoke(
            *signature, True, True, True, self._jvm.scala.Option.empty()
        )

    def _class(self, class_name: str) -> JavaObject:
        return self._jvm.java.lang.Class.forName(class_name)

    def _type(self, class_name: str) -> JavaObject:
        return self._sql.types.ObjectType(self._class(class_name))

    def _list(self, *elements: JavaObject) -> JavaObject:
        return self._jvm.PythonUtils.toSeq(list(elements))
