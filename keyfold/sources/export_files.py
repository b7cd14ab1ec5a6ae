"""Writing and reading export folders.

A full export of table ``T`` with id ``E`` lives under ``T/AWSDynamoDB/E/``:
gzip data files of Ion lines in ``data/``, then ``manifest-summary.json`` and
last the completion marker ``manifest-files.json``, which lists every data
file with its line count.  Incremental exports append their data files to the
shared ``T/AWSDynamoDB/data/`` folder and write their marker under their id.

JSON is valid Ion text, so records are written with ``to_json`` behind a
``$ion_1_0`` prefix and read back by the decoder unchanged.  Data files are
written by the executors; only the list of written files (one entry per
file) reaches the driver, to write the marker.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.dates import utc_wall_clock

ION_PREFIX = "$ion_1_0 "


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path, on any file system that Spark reads, is a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small metadata file (a manifest) in one step."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _replace_small_file(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_ion_files(
    spark: SparkSession, lines: DataFrame, folder: str, group: str | None = None
) -> list[dict]:
    """Write a ``line`` column as gzip ``.ion.gz`` files into ``folder``.

    Files are first written to a staging folder made by this call, counted,
    then renamed into place; the staging folder is removed afterwards.  With
    ``group``, one job writes the files of every group value (each file holds
    one group's lines).  Returns one entry per data file: path, line count and
    group value.
    """
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    if group:
        lines.select(group, "line").write.partitionBy(group).option("compression", "gzip").text(
            staging
        )
    else:
        lines.select("line").write.option("compression", "gzip").text(staging)
    written = spark.read.text(staging)
    keys = [F.col("_metadata.file_path").alias("path")] + ([F.col(group)] if group else [])
    counts = written.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines")).collect()
    fs, _ = _fs(spark, staging)
    jvm = spark._jvm
    entries = []
    for row in counts:
        src = jvm.org.apache.hadoop.fs.Path(row["path"])
        dst = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{uuid.uuid4().hex}.ion.gz")
        if not fs.rename(src, dst):
            raise OSError(f"could not move {row['path']} into {folder}")
        entries.append(
            {
                "path": dst.toString(),
                "lines": int(row["lines"]),
                "group": str(row[group]) if group else None,
            }
        )
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return entries


def _relative(path: str, root: str) -> str:
    root = root.rstrip("/") + "/"
    for prefix in (root, "file:" + root, "file://" + root):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


def _manifest_text(entries: list[dict], root: str) -> str:
    """A line for each data file; one empty line without any, as Spark's listings skip files of no bytes."""
    lines = [json.dumps({"itemCount": e["lines"], "dataFileS3Key": _relative(e["path"], root)}) for e in entries]
    return "\n".join(lines) + "\n"


def full_export_lines(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``{Item:{...}}`` Ion lines of flat rows; NULL fields are left out."""
    record = F.struct(F.struct(*[F.col(f) for f in fields]).alias("Item"))
    return rows.select(F.concat(F.lit(ION_PREFIX), F.to_json(record)).alias("line"))


def change_record_lines(
    records: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """``{Record:{NewImage:{...},OldImage:{keys}}}`` Ion lines of netted records."""
    old_key: Column = F.when(
        F.col("OldImage").isNotNull(), F.struct(*[F.col(f"OldImage.{k}").alias(k) for k in keys])
    )
    record = F.struct(F.struct(F.col("NewImage").alias("NewImage"), old_key.alias("OldImage")).alias("Record"))
    return records.select(*carry, F.concat(F.lit(ION_PREFIX), F.to_json(record)).alias("line"))


def _completed(spark: SparkSession, export_dir: str) -> bool:
    """An export exists once its marker does; a started but unfinished attempt does not count."""
    return path_exists(spark, f"{export_dir}/manifest-files.json")


def _start(spark: SparkSession, export_dir: str) -> None:
    fs, p = _fs(spark, f"{export_dir}/_started")
    if not fs.exists(p):
        write_small_file(spark, f"{export_dir}/_started", "started\n")


def write_full_export(
    rows: DataFrame, root: str, table: str, export_id: str, fields: Sequence[str]
) -> dict:
    """Write a full export of ``rows`` and, last, its marker; never overwrite a completed one.

    A retry after a failed attempt may reuse the export id: files of the failed
    attempt are not listed by the new marker, and manifest validation reports
    them as unlisted.
    """
    spark = rows.sparkSession
    export_dir = f"{root.rstrip('/')}/{table}/AWSDynamoDB/{export_id}"
    if _completed(spark, export_dir):
        raise FileExistsError(f"export {export_id} of {table} already exists")
    _start(spark, export_dir)
    entries = write_ion_files(spark, full_export_lines(rows, fields), f"{export_dir}/data")
    summary = {"exportType": "FULL_EXPORT", "outputFormat": "ION", "itemCount": sum(e["lines"] for e in entries)}
    _replace_small_file(spark, f"{export_dir}/manifest-summary.json", json.dumps(summary) + "\n")
    write_small_file(spark, f"{export_dir}/manifest-files.json", _manifest_text(entries, root))
    return {"export_dir": export_dir, "files": entries}


def write_incremental_exports(
    records: DataFrame, root: str, table: str, keys: Sequence[str], exports: DataFrame | None = None
) -> dict[str, list[dict]]:
    """Append netted change records of many exports to the shared data folder in one
    job, then write each export's marker (``records`` carry an ``export_id``).

    ``exports`` names the exports by ``export_id``, those without changes too; their
    marker lists no file.  Left out, the exports are those that have records.
    Exports that are complete already are left as they are, so a write that
    stopped halfway is finished by running it again.  Returns the data files of
    each export written now.
    """
    spark = records.sparkSession
    base = f"{root.rstrip('/')}/{table}/AWSDynamoDB"
    named = records if exports is None else exports
    every = [r["export_id"] for r in named.select("export_id").distinct().collect()]
    ids = [i for i in every if not _completed(spark, f"{base}/{i}")]
    if not ids:
        return {}
    for export_id in ids:
        _start(spark, f"{base}/{export_id}")
    lines = change_record_lines(records.where(F.col("export_id").isin(ids)), keys, carry=["export_id"])
    entries = write_ion_files(spark, lines, f"{base}/data", group="export_id")
    by_export: dict[str, list[dict]] = {i: [] for i in ids}
    for e in entries:
        by_export[e["group"]].append(e)
    for export_id, files in by_export.items():
        summary = {
            "exportType": "INCREMENTAL_EXPORT",
            "outputFormat": "ION",
            "itemCount": sum(e["lines"] for e in files),
        }
        _replace_small_file(
            spark, f"{base}/{export_id}/manifest-summary.json", json.dumps(summary) + "\n"
        )
        write_small_file(spark, f"{base}/{export_id}/manifest-files.json", _manifest_text(files, root))
    return by_export


def read_export_lines(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    """Lines of every export object under ``root`` as ``bucket, key, line_no, line``.

    Data files are gzip and never split, so a file's lines arrive in order in
    one task and are numbered there.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    numbered = raw.withColumn(
        "line_no",
        F.row_number().over(Window.partitionBy("path").orderBy("_pos")),
    )
    prefix = root.rstrip("/") + "/"
    key = F.regexp_replace(F.col("path"), r"^(file:)?(//)?" + _escape(prefix), "")
    return numbered.select(F.lit(bucket).alias("bucket"), key.alias("key"), "line_no", "line")


def list_export_objects(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    """The listing of an export folder as ``bucket, key, size, last_modified``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    prefix = root.rstrip("/") + "/"
    key = F.regexp_replace(F.col("path"), r"^(file:)?(//)?" + _escape(prefix), "")
    return files.select(
        F.lit(bucket).alias("bucket"),
        key.alias("key"),
        F.col("length").alias("size"),
        utc_wall_clock(F.col("modificationTime")).alias("last_modified"),
    )


def _escape(text: str) -> str:
    specials = set(r".^$*+?()[]{}|\\")
    return "".join("\\" + c if c in specials else c for c in text)
