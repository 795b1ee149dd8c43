"""Publishing of datasets: external tables, appends, atomic replacement and single-file CSV.

Published datasets are exposed as external tables over their locations, so
readers go through the catalog.  An append adds files and refreshes the
table's file listing; a rewrite goes to a new version folder and the table is
pointed at it in one catalog operation, so readers see either the old or the
new version, never a half-written one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_table(
    spark: SparkSession, name: str, path: str, source: str = "parquet", schema: StructType | None = None
) -> None:
    """Creates or re-points an external table ``name`` over the dataset at ``path``.

    A dataset without any file yet needs its ``schema``.
    """
    if schema is None or has_files(spark, path):
        schema = spark.read.format(source).load(path).schema
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source=source, schema=schema)
        return
    there, new = ([(f.name.lower(), f.dataType) for f in s] for s in (spark.table(name).schema, schema))
    if sorted(there, key=str) != sorted(new, key=str):
        raise ValueError(f"table {name} exists with other columns than the dataset at {path}")
    spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def append_to_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> None:
    """Adds ``df`` as new files of the dataset at ``path`` and refreshes the table's listing.

    Existing files are never rewritten.  The rows take the types that the dataset has.
    """
    typed_like(spark, df, path).hint("rebalance").write.mode("append").parquet(path)
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
    else:
        register_table(spark, name, path)


def typed_like(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """``df`` with each column in the type that the dataset at ``path`` has for it, if that holds any files."""
    if not has_files(spark, path):
        return df
    there = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    return df.select(*[F.col(f.name).cast(there.get(f.name, f.dataType)).alias(f.name) for f in df.schema])


def add_files_once(spark: SparkSession, df: DataFrame, path: str, label: str) -> None:
    """Adds ``df`` as files of the dataset at ``path``, once for each ``label``.

    The rows are written to a hidden folder first and their files then moved
    beside those of the dataset.  A repeated call, as after a failure, only
    moves what the complete first write has left there.
    """
    staged = f"{path.rstrip('/')}/_added/{label}"
    if not existing(spark, [f"{staged}/_SUCCESS"]):
        typed_like(spark, df, path).hint("rebalance").write.mode("overwrite").parquet(staged)
    fs, folder = _fs(spark, staged)
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("part-"):
            fs.rename(status.getPath(), _fs(spark, f"{path.rstrip('/')}/{name}")[1])


def replace_atomically(spark: SparkSession, df: DataFrame, name: str, base: str) -> str:
    """Writes ``df`` as a new version under ``base`` and switches table ``name`` to it.

    Returns the new version's location.  Earlier versions stay in place for
    readers that started before the switch, until :func:`remove_version`.
    """
    location = f"{base.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.hint("rebalance").write.mode("errorifexists").parquet(location)
    register_table(spark, name, location)
    return location


def remove_version(spark: SparkSession, location: str) -> None:
    """Removes a version that the caller published with :func:`replace_atomically` and has since replaced."""
    fs, path = _fs(spark, location)
    fs.delete(path, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def csv_field(c: Column) -> Column:
    """One CSV field: NULL as empty, quoted with doubled quotes when it holds a comma, quote or line break."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def csv_lines(df: DataFrame) -> DataFrame:
    """Each row as one CSV line in a ``value`` column."""
    return df.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns]).alias("value"))


def write_single_csv(spark: SparkSession, df: DataFrame, target: str) -> None:
    """Writes ``df`` as one headed CSV file named ``target``, rows in their current order.

    The lines are written by one executor task into a fresh staging folder
    next to the target, and the single part file is renamed into place, where
    it replaces an earlier one.  NULL is an empty field, so a row whose
    only field is NULL is an empty line.
    """
    fs, target_path = _fs(spark, target)
    staging = f"{target}.staging-{uuid.uuid4().hex}"
    header = spark.range(1).select(F.lit(",".join(df.columns)).alias("value"))
    body = csv_lines(df).withColumn("_pos", F.monotonically_increasing_id())
    lines = header.select(F.lit(-1).cast("long").alias("_pos"), "value").unionByName(body)
    lines.repartition(1).sortWithinPartitions("_pos").select("value").write.option("lineSep", "\n").text(staging)
    _, staging_path = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    fs.mkdirs(target_path.getParent())
    _rename_over(spark, parts[0], fs.makeQualified(target_path))
    fs.delete(staging_path, True)


def _rename_over(spark: SparkSession, source, target) -> None:
    """Renames a file, replacing the target in one step if there is one."""
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), sc._jsc.hadoopConfiguration()).rename(source, target, options)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def existing(spark: SparkSession, paths: list[str]) -> list[str]:
    """The given paths that exist."""
    out = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        if fs.exists(hpath):
            out.append(path)
    return out


def has_files(spark: SparkSession, path: str) -> bool:
    """True if a dataset's folder holds part files, in itself or one level below."""
    fs, folder = _fs(spark, path)
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return any(len(fs.globStatus(pattern(folder, glob)) or ()) for glob in ("part-*", "[^_.]*/part-*"))


def ensure_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _fs(spark, folder)
    fs.mkdirs(path)
