"""Article CSV files: three fields per record, with doubled quotes and line breaks inside quoted fields.

Spark's CSV source assumes a single header and line separator, does not number records, and fails the whole job on a
record with very many fields. Files are therefore read as text and split into records and fields with regexes. Small
files are parsed whole; large files are read in parallel, in blocks of lines. Both paths produce the same rows.
"""

import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from gistmill.functions.text import lowercase
from gistmill.operators.skew import join_lookup, repartition_small_input
from gistmill.sources.csv_lines import assemble_records
from gistmill.workspace import materialize_as_parquet, verbatim

ARTICLE_SCHEMA = (
    StructType()
    .add("headline", StringType())
    .add("title", StringType())
    .add("text", StringType())
)
FIELDS = ARTICLE_SCHEMA.names
RECORD_KEY = ("file", "record_no")

WHOLE_FILE_BYTES = 8 * 1024 * 1024
FILES_PER_BATCH = 10_000

# A field may start with a quoted section, which extends to the end of the file if the quote is never closed.
_QUOTED = r'"((?:[^"]++|"")*+)"?'
_FIELD = rf"(?:{_QUOTED})?+[^,\n]*+"
_RECORD = rf"(?=[^\n]){_FIELD}(?:,{_FIELD})*+"


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse ``content`` into one row per record: ``header_kind, record_no, accepted, record`` and the three fields.

    The header is record 0, and a file without records yields one row with a null ``record_no``. Fields are mapped by
    name if the header lists all three, in any order or case, and by position otherwise. A record is ``accepted``
    if it follows the header and has exactly three fields. Empty fields are null.
    """
    id_cols = [name for name in files_df.columns if name != "content"]
    content = replace(
        regexp_replace("content", r"\A\uFEFF", ""), lit("\r\n"), lit("\n")
    )
    records_df = files_df.withColumn(
        "records", regexp_extract_all(content, lit(_RECORD), 0)
    )
    records_df = _with_header(records_df, get("records", 0))
    numbered_records = posexplode_outer("records").alias("record_no", "record")
    return _with_fields(
        records_df.select(*id_cols, "header_kind", "names", numbered_records), id_cols
    )


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read files, folders or globs and parse them as ``parse_files`` does. ``file`` is each record's source URI."""
    return _read_records(spark, path, path)


def _read_records(
    spark: SparkSession, path: str | list[str], maybe_large: str | list[str]
) -> DataFrame:
    is_small = col("_metadata.file_size") <= WHOLE_FILE_BYTES
    files_df = spark.read.text(path, wholetext=True)
    small_df = parse_files(
        files_df.filter(is_small)
        .select("_metadata.file_path", "value")
        .toDF("file", "content")
    )
    if not maybe_large:
        return small_df
    lines_df = spark.read.text(maybe_large, lineSep="\n").filter(~is_small)
    if lines_df.isEmpty():
        return small_df
    large_df = assemble_records(lines_df)
    headers_df = _with_header(large_df.filter(col("record_no") == 0), col("record"))
    headers_df = headers_df.select("file", "header_kind", "names")
    return small_df.unionByName(
        _with_fields(
            join_lookup(large_df, headers_df, ["file"], ["record_no"]), ["file"]
        )
    )


def get_small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that reduce the task count when reading many small files.

    By default each file is listed in its own task, and few files are read per task. Every task sends kilobytes of
    metrics to the driver, which can exceed the size of the files themselves.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "32k",
    }


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path, length`` of each new file in ``folder``. Use ``read_micro_batch`` to parse a batch."""
    # A file source uses the config of the session that created it for as long as it runs, so give it its own session.
    source_session = spark.newSession()
    for name, value in (get_small_file_settings(spark) | spark.conf.getAll).items():
        if source_session.conf.get(name, None) != value:
            source_session.conf.set(name, value)
    reader = source_session.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", files_per_batch
    )
    schema = "path string, modificationTime timestamp, length long, content binary"
    view_name = f"arrivals_{uuid.uuid4().hex}"
    reader.schema(schema).load(verbatim(folder)).createGlobalTempView(view_name)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        return spark.readStream.table(f"{database}.{view_name}").select(
            "path", "length"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_micro_batch(batch_df: DataFrame) -> DataFrame:
    """Read the files in one micro-batch of ``stream_files``, with the same output as ``read_records``."""
    file_sizes = {verbatim(row.path): row.length for row in batch_df.collect()}
    large_paths = [path for path, size in file_sizes.items() if size > WHOLE_FILE_BYTES]
    return _read_records(batch_df.sparkSession, list(file_sizes), large_paths)


def store_records(records_df: DataFrame) -> DataFrame:
    """Materialize parsed records in shared storage, keeping the raw ``record`` only where it was not accepted."""
    return materialize_as_parquet(
        records_df.withColumn("record", when(~col("accepted"), col("record")))
    )


def filter_accepted_records(records_df: DataFrame) -> DataFrame:
    """Return the accepted records as article rows."""
    return records_df.filter("accepted").drop("header_kind", "accepted", "record")


def rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the raw records that have too few or too many fields."""
    return records_df.filter(~col("accepted") & (col("record_no") > 0)).drop(
        "header_kind", "accepted", *FIELDS
    )


def audit_files(records_df: DataFrame, file_key: str = "file") -> DataFrame:
    """Return each file's header kind and its counts of total, rejected, null-text and duplicate records."""
    is_accepted = col("accepted")
    is_data_record = col("record_no") > 0
    record_hash = sha2(to_json(struct(*FIELDS)), 256)
    return records_df.groupBy(file_key, "header_kind").agg(
        count_if(is_data_record).alias("n_records"),
        count_if(is_data_record & ~is_accepted).alias("n_rejected"),
        count_if(is_accepted & col("text").isNull()).alias("n_without_text"),
        (count_if(is_accepted) - count_distinct(when(is_accepted, record_hash))).alias(
            "n_repeats"
        ),
    )


def write_uploads(uploads_df: DataFrame, folder: str) -> None:
    """Write each ``file_id, content`` row to ``<file_id>.csv`` under the URI ``folder``.

    Executors write the exact bytes directly, because Spark's text writer ends every file with a newline.
    Each file is written to a temporary path and then renamed, so readers and retried tasks never see a partial file.
    """
    folder_uri = quote(folder.replace("s3a://", "s3://", 1), safe=":/@")

    def write_partition(rows: Iterator[Row]) -> None:
        executor_fs, root = fs.FileSystem.from_uri(folder_uri)
        for file_id, content in rows:
            temp_path = posixpath.join(root, f".{uuid.uuid4().hex}")
            with executor_fs.open_output_stream(temp_path) as stream:
                stream.write(content.encode())
            executor_fs.move(temp_path, posixpath.join(root, f"{file_id}.csv"))

    driver_fs, path = fs.FileSystem.from_uri(folder_uri)
    driver_fs.create_dir(path)
    repartition_small_input(uploads_df.select("file_id", "content")).foreachPartition(
        write_partition
    )


def with_file_ids(records_df: DataFrame) -> DataFrame:
    """Replace ``file`` with the ``file_id`` that ``write_uploads`` encoded in the file name."""
    file_id = regexp_extract("file", r"/(-?\d+)\.csv$", 1).cast("bigint")
    return records_df.withColumn("file", file_id).withColumnRenamed("file", "file_id")


def _with_header(df: DataFrame, first_record: Column) -> DataFrame:
    """Parse the header and add ``header_kind`` and ``names``, the field names in file order."""
    expected, header = lit(FIELDS), col("header")
    names_match = sort_array(header) == sort_array(expected)
    kind = (
        when(header.isNull(), "none")
        .when(header == expected, "standard")
        .when(names_match, "reordered")
    )
    header_cols = {
        "header_kind": kind.otherwise("unknown"),
        "names": when(names_match, header).otherwise(expected),
    }
    return df.withColumn("header", _parse_fields(lowercase(first_record))).withColumns(
        header_cols
    )


def _with_fields(records_df: DataFrame, id_cols: list[str]) -> DataFrame:
    fields = col("fields")
    is_accepted = coalesce(
        (col("record_no") > 0) & (F.size(fields) == len(FIELDS)), lit(False)
    )
    article = struct(
        *[get(fields, array_position("names", name) - 1) for name in FIELDS]
    ).cast(ARTICLE_SCHEMA)
    # Wrap the parse in a generator so it runs once per record, however many downstream filters reference it.
    parsed_df = records_df.withColumn(
        "fields", explode(array(_parse_fields(col("record"))))
    )
    parsed_df = parsed_df.withColumns({"accepted": is_accepted, "article": article})
    return parsed_df.select(
        *id_cols, "header_kind", "record_no", "accepted", "record", "article.*"
    )


def _parse_fields(record: Column) -> Column:
    def parse_value(field: Column) -> Column:
        unquoted = replace(
            regexp_replace(field, rf"\A{_QUOTED}", "$1"), lit('""'), lit('"')
        )
        return (
            when(field.isin("", '"', '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1),
        parse_value,
    )
