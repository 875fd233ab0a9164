"""CSV exchange: headed UTF-8 export and a typed, header-checked import.

Fields holding a comma, a double quote or a line break are quoted with inner
quotes doubled; text keeps its blanks exactly (Spark trims them by default on
both sides, so that is switched off). Null is an empty field; on import the
text ``NULL`` is read as null too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}

# Schema of the exported deploy fact, in column order.
DEPLOY_FACT_SCHEMA = T.StructType([
    T.StructField("deploy_id", T.LongType()),
    T.StructField("time_id", T.IntegerType()),
    T.StructField("repository_id", T.LongType()),
    T.StructField("engineer_id", T.LongType()),
    T.StructField("timestamp_deploy", T.TimestampNTZType()),
    T.StructField("lead_time_minutes", T.IntegerType()),
    T.StructField("change_fail_rate", T.DoubleType()),
    T.StructField("recovery_time_minutes", T.IntegerType()),
    T.StructField("is_rollback", T.BooleanType()),
    T.StructField("is_hotfix", T.BooleanType()),
    T.StructField("lines_added", T.IntegerType()),
    T.StructField("lines_removed", T.IntegerType()),
    T.StructField("ai_generated_pct", T.DoubleType()),
    T.StructField("pr_review_time_minutes", T.IntegerType()),
    T.StructField("num_comments_review", T.IntegerType()),
    T.StructField("num_approvals", T.IntegerType()),
    T.StructField("num_revisions_requested", T.IntegerType()),
    T.StructField("deploy_status", T.StringType()),
    T.StructField("deploy_trigger", T.StringType()),
    T.StructField("environment", T.StringType()),
    T.StructField("pr_number", T.LongType()),
    T.StructField("pr_title", T.StringType()),
    T.StructField("scenario", T.StringType()),
])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as headed UTF-8 CSV into the new folder ``path`` and return it.

    By default each partition writes its own part file, so the export scales
    with the table. ``single_file`` funnels the rows through one task into one
    part file; use it only for small tables a person opens, such as rosters.
    An existing ``path`` is an error, never overwritten.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).option("emptyValue", '""').csv(path)
    return path


def write_csv_per_value(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write one headed CSV file for each value of ``column`` into the new folder ``path``; return them read back.

    A file is written by one task, so its rows must suit a file that a person opens.
    """
    df.repartition(column).write.mode("errorifexists").options(**_CSV_OPTIONS).partitionBy(column).csv(path)
    # The files lack ``column``: their folders name it, so it comes last in the schema.
    schema = T.StructType([*(f for f in df.schema if f.name != column), df.schema[column]])
    return df.sparkSession.read.options(**_CSV_OPTIONS).schema(schema).csv(path).select(*df.columns)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV against a declared schema.

    Both an empty field and the text ``NULL`` are null. A missing path fails
    when the plan is built, a header that differs from the schema in names or
    order fails the read (Spark checks each file's header), and a value that
    does not convert to its column type fails under ANSI casting.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true").option("mode", "FAILFAST").option("enforceSchema", "false")
        .schema(text_schema).csv(path)
    )
    cols = []
    for f in schema.fields:
        v = F.when((F.col(f.name) == "NULL") | (F.col(f.name) == ""), F.lit(None)).otherwise(F.col(f.name))
        cols.append(v.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headed CSV keeping every field as text; an empty field is null."""
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").schema(text_schema).csv(path)
