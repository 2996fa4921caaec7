"""CSV and JSON files: tolerant CSV reads and exports for downstream tools.

Multi-line CSV is not splittable, so a large export should be read once and
stored as Parquet; everything after that reads the Parquet copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, FloatType, MapType, StringType,
                               StructField, StructType)


def read_csv_tolerant(spark: SparkSession, path: str, columns: list[str],
                      corrupt_column: str = "_corrupt_record") -> DataFrame:
    """Every column as text; quoted newlines and doubled quotes kept; bad lines flagged."""
    schema = StructType([StructField(c, StringType()) for c in columns] +
                        [StructField(corrupt_column, StringType())])
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
            .option("encoding", "UTF-8").schema(schema).csv(path))


def read_csv_headed(spark: SparkSession, path: str, key: str, within: int = 10) -> tuple[DataFrame, DataFrame]:
    """A CSV file, or a folder of them, whose column names are spread over several rows; returns rows and rejects.

    The header ends at the first of the first rows that has the cell ``key``, in any case; all files have
    the same header.  A column's name is its non-empty header cells, trimmed, joined with ``_`` and in lower case.
    All values are text and stay as they are, but empty ones are NULL.  Rows with too many fields go to
    the rejects (file, first_field, record); missing fields are NULL.  Each file is read by one task.
    """
    options = {"multiLine": True, "escape": '"', "encoding": "UTF-8"}
    width = len(spark.read.options(**options).csv(path).columns)
    cells = [f"_c{i}" for i in range(width)]
    schema = StructType([StructField(c, StringType()) for c in [*cells, "_record"]])
    rows = spark.read.options(**options, columnNameOfCorruptRecord="_record").schema(schema).csv(path).select(
        "*", F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_at"))
    # Ids follow the order of rows in a partition, and no file is split.
    starts = rows.groupBy("_file").agg(F.min("_at").alias("_start"))
    placed = rows.join(starts, "_file").withColumn("_row", F.col("_at") - F.col("_start"))
    first_file = starts.agg(F.min("_file")).first()[0]
    top = placed.where((F.col("_file") == first_file) & (F.col("_row") < within)).orderBy("_row").select(*cells).collect()
    ends = [i for i, row in enumerate(top, 1) if any((cell or "").strip().lower() == key for cell in row)]
    if not ends:
        raise ValueError(f"none of the first {within} rows has a cell '{key}'")
    names = ["_".join(cell.strip() for cell in column if cell and cell.strip()).lower() for column in zip(*top[:ends[0]])]
    data = placed.where(F.col("_row") >= ends[0])
    # What is left of a record without its quoted parts has a comma between any two fields.
    separators = F.length(F.regexp_replace("_record", '"[^"]*"|[^,"]', ""))
    too_long = F.coalesce(separators >= width, F.lit(False))
    kept = data.where(~too_long).select(*(F.nullif(F.col(c), F.lit("")).alias(name) for c, name in zip(cells, names)))
    return kept, data.where(too_long).select(F.col("_file").alias("file"), F.col("_c0").alias("first_field"), F.col("_record").alias("record"))


def _csv_ready(df: DataFrame) -> DataFrame:
    """Arrays and structs become their JSON text, which CSV can hold."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (ArrayType, StructType, MapType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, null_value: str = "NULL", mode: str = "overwrite",
              header_rows: list[list[str]] | None = None) -> str:
    """UTF-8 CSV with a header line in each file, every field quoted, inner quotes doubled.

    ``header_rows`` replace the line of column names.
    NULL is written as the bare token, so that it differs from a quoted text of the same letters.
    Spark's own CSV writer quotes the token too, so the lines are put together here.
    """
    def quoted(value):
        return F.concat(F.lit('"'), F.replace(value.cast("string"), F.lit('"'), F.lit('""')), F.lit('"'))

    ready = _csv_ready(df)
    line = F.concat_ws(",", *(F.coalesce(quoted(F.col(f"`{c}`")), F.lit(null_value)) for c in ready.columns))
    header = F.concat_ws("\n", *(F.concat_ws(",", *(quoted(F.lit(c)) for c in cells)) for cells in header_rows or [ready.columns]))
    # The lower 33 bits of the id number the rows of a partition, which becomes a file.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    (ready.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("line"))
     .write.mode(mode).option("maxRecordsPerFile", 0).text(path))
    return path


def read_csv_export(spark: SparkSession, path: str, schema: StructType,
                    null_value: str = "NULL") -> DataFrame:
    """Read back files written by :func:`write_csv` with the same settings.

    Spark's reader also takes a quoted text that equals the NULL token for NULL.
    """
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = (spark.read.option("header", True).option("escape", '"').option("nullValue", null_value)
           .option("multiLine", True).schema(text_schema).csv(path))
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, (ArrayType, StructType, MapType)):
            cols.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def _nan_free(col, data_type):
    """``col`` with every NaN double, at any depth, replaced by NULL."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col)
    if isinstance(data_type, StructType):
        return F.when(col.isNotNull(), F.struct(*[
            _nan_free(col[f.name], f.dataType).alias(f.name) for f in data_type.fields]))
    if isinstance(data_type, ArrayType):
        return F.transform(col, lambda x: _nan_free(x, data_type.elementType))
    return col


def nan_to_null_deep(df: DataFrame) -> DataFrame:
    return df.select(*[_nan_free(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """One JSON object per line; NULL fields written as null, nesting kept."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)
    return path
