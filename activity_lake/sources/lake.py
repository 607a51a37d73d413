"""Reading raw tables, and writing lake tables in versions that readers switch to together.

A table's rows lie under `{root}/{layer}/{table}/v=<version>`, in folders by partition
column, sorted so that scans prune folders and row groups. A new version is written
beside the old one. Which folders make up each table stands in a numbered file
under `{root}/_versions`; the highest number holds. Writing that file is the last step
of a job, so readers see all of its tables or none, and a version may share the
folders it doesn't change with the one before.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_lake.schemas import TABLE_BY_NAME

RAW_TABLES = (
    "activity_records", "activity_pages", "athlete_profiles", "gear_records",
    "token_store", "token_updates",
)
# Values of a column that every task may hold, at most, to find stored rows by them.
MOST_SHARED_KEYS = 1_000_000


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A landed raw table stored as Parquet under `source_dir`."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_raw_or_empty(spark: SparkSession, source_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """As `read_raw`; an empty table of `schema` where nothing has landed yet."""
    try:
        return read_raw(spark, source_dir, name)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def written(df: DataFrame, path: str) -> DataFrame:
    """`df` written to `path` once and read back, for plans that use it several
    times or join it on a key that may be hot."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(root: str, qualified: str) -> str:
    layer, name = qualified.split(".")
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = (), mode: str = "overwrite", options: dict | None = None,
                dealt: bool = False) -> None:
    """Replace the table at `path` with `df`, as Parquet.

    With partition columns, rows are rebalanced on them: a hash shuffle that
    puts each partition value in few tasks (so few files per folder), while
    AQE splits a skewed value over several tasks and merges small ones. Rows
    that already lie together by partition value (`dealt`) stay where they are. Rows
    are sorted inside files so that row-group statistics prune lookups. Files are
    compressed by Zstandard, which takes less space than Parquet's default in Spark.
    """
    out = df
    if partition_by and not dealt:
        out = out.hint("rebalance", *partition_by)
    if partition_by or sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    w = out.write.mode(mode).options(**{"compression": "zstd", **(options or {})})
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _files(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system for `path`, and the path as it wants it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself and that nothing reads any more."""
    fs, at = _files(spark, path)
    fs.delete(at, True)


def lake_state(spark: SparkSession, root: str) -> dict:
    """What readers see: `number`, `tables` (schema and folders of each) and `notes`."""
    fs, folder = _files(spark, f"{root}/_versions")
    names = [f.getPath() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    newest = max((n for n in names if n.getName().endswith(".json")), key=lambda n: n.getName(), default=None)
    if newest is None:
        return {"number": 0, "tables": {}, "notes": {}}
    return json.loads(spark.read.text(newest.toString(), wholetext=True).first()[0])


def write_version(df: DataFrame, root: str, qualified: str, dealt: bool = False) -> dict:
    """Write rows of a table beside its current ones; returns what `switch_tables` takes.

    `dealt` as in `write_table`.
    """
    spec = TABLE_BY_NAME.get(qualified)
    partition_by, sort_by = (spec.partition_by, spec.sort_by) if spec else ((), ())
    version = f"v={uuid.uuid4().hex}"
    bloom = {f"parquet.bloom.filter.enabled#{c}": "true" for c in (spec.find_by if spec else ())}
    write_table(df, f"{table_path(root, qualified)}/{version}", partition_by, sort_by, options=bloom, dealt=dealt)
    folders = [version]
    if partition_by:
        fs, found = _files(df.sparkSession, "/".join([table_path(root, qualified), version, *(f"{c}=*" for c in partition_by)]))
        folders = ["/".join(f.getPath().toString().split("/")[-len(partition_by) - 1:]) for f in fs.globStatus(found)]
    return {"schema": df.schema.json(), "folders": sorted(folders)}


def open_version(spark: SparkSession, root: str, qualified: str, entry: dict) -> DataFrame:
    """The rows of a written version."""
    schema = T.StructType.fromJson(json.loads(entry["schema"]))
    path, folders = table_path(root, qualified), entry["folders"]
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if "/" in folders[0]:
        reader = reader.option("basePath", path)
    return reader.parquet(*(f"{path}/{f}" for f in folders)).select(*schema.names)


def switch_tables(spark: SparkSession, root: str, tables: dict[str, dict], **notes) -> None:
    """Let readers and the catalogue see new versions of `tables`, all at once.

    Fails if another job has switched tables meanwhile.
    """
    state = lake_state(spark, root)
    new = {"number": state["number"] + 1, "tables": {**state["tables"], **tables}, "notes": {**state["notes"], **notes}}
    fs, draft = _files(spark, f"{root}/_versions/draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(json.dumps(new).encode())
    out.close()
    if not fs.rename(draft, _files(spark, f"{root}/_versions/{new['number']:010d}.json")[1]):
        raise RuntimeError(f"another job has switched the tables under {root}; run this one again")
    for name, catalogued in new["notes"].get("catalogue", {}).items():
        if name in tables:
            register_version(spark, root, name, catalogued, tables[name])


def in_catalogue(spark: SparkSession, root: str, catalogued: str) -> bool:
    """Whether a catalogue table of this name stands for a table under `root`."""
    return spark.catalog.tableExists(catalogued) and any(
        r.value == root for r in spark.sql(f"SHOW TBLPROPERTIES {catalogued}").where("key = 'lake'").collect())


def register_version(spark: SparkSession, root: str, qualified: str, catalogued: str, entry: dict) -> None:
    """Point a catalogue table at the folders of a version."""
    if not in_catalogue(spark, root, catalogued):
        return
    path, spec = table_path(root, qualified), TABLE_BY_NAME[qualified]
    if not spec.partition_by:
        spark.sql(f"ALTER TABLE {catalogued} SET LOCATION '{path}/{entry['folders'][0]}'")
        return

    def values(partition: str) -> str:
        pairs = (part.split("=") for part in partition.split("/")[-len(spec.partition_by):])
        return "PARTITION (" + ", ".join(f"{k}={'null' if v.startswith('__HIVE') else v}" for k, v in pairs) + ")"

    wanted = {values(f): f for f in entry["folders"]}
    held = [values(r.partition) for r in spark.sql(f"SHOW PARTITIONS {catalogued}").collect()]
    if held:
        spark.sql(f"ALTER TABLE {catalogued} DROP IF EXISTS {', '.join(held)}")
    if wanted:
        added = " ".join(f"{v} LOCATION '{path}/{f}'" for v, f in wanted.items())
        spark.sql(f"ALTER TABLE {catalogued} ADD {added}")
    spark.catalog.refreshTable(catalogued)


def replace_table(spark: SparkSession, root: str, qualified: str, df: DataFrame, dealt: bool = False, **notes) -> DataFrame:
    """Replace one lake table and return it as read back; `dealt` as in `write_table`."""
    switch_tables(spark, root, {qualified: write_version(df, root, qualified, dealt)}, **notes)
    return read_layer_table(spark, root, qualified)


def read_layer_table(spark: SparkSession, root: str, qualified: str) -> DataFrame:
    """A lake table as last switched to."""
    return open_version(spark, root, qualified, lake_state(spark, root)["tables"][qualified])


def keys_to_find(stored: DataFrame, key: Sequence[str], named: Sequence[DataFrame]) -> tuple[list[DataFrame], bool]:
    """Keys by which `find_rows` and `replace_partitions` tell stored rows apart, and whether these stay where they lie.

    Each of `named` holds the distinct values of one column; a row is meant if any of them
    has its value. Few values are handed to every task. Otherwise the keys of the rows
    meant are looked up first, from the columns in `named` alone.
    """
    if all(k.count() <= MOST_SHARED_KEYS for k in named):
        return [F.broadcast(k) for k in named], True
    found = [stored.join(k, k.columns, "left_semi").select(*key) for k in named]
    return [reduce(DataFrame.unionByName, found).distinct()], False


def find_rows(stored: DataFrame, keys: Sequence[DataFrame]) -> DataFrame:
    """The stored rows that any of `keys` names, each once."""
    marks = [f"_named_{i}" for i in range(len(keys))]
    rows = stored
    for mark, k in zip(marks, keys):
        rows = rows.join(k.withColumn(mark, F.lit(True)), k.columns, "left")
    return rows.where(F.coalesce(*marks)).select(*stored.columns)


def _folder(columns: Sequence[str]) -> Column:
    """The folder of a row in a table partitioned by `columns`."""
    return F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
                              for c in columns])


def replace_partitions(spark: SparkSession, root: str, qualified: str, rows: DataFrame, places: DataFrame,
                       keys: Sequence[DataFrame], in_place: bool) -> dict:
    """A new version of a partitioned table in which `rows` stand for the stored ones that `keys` name.

    `places` holds the partition columns, old and new, of the rows that differ. Only
    these partitions are written; the others keep their folders and files. `keys` and
    `in_place` come from `keys_to_find`: where stored rows stay in place, they are written
    from where they are read, and only the new rows are dealt to their partitions.
    """
    spec, entry = TABLE_BY_NAME[qualified], lake_state(spark, root)["tables"][qualified]
    folder = _folder(spec.partition_by)
    touched = {r[0] for r in places.select(folder).distinct().collect()}
    if not touched:
        return entry
    old = {f: f.split("/", 1)[1] in touched for f in entry["folders"]}
    kept = open_version(spark, root, qualified, {**entry, "folders": [f for f, hit in old.items() if hit]})
    for k in keys:
        kept = kept.join(k, k.columns, "left_anti")
    new = rows.where(folder.isin(touched)).select(*kept.columns)
    if in_place:
        new = new.hint("rebalance", *spec.partition_by)
    written_folders = write_version(kept.unionByName(new), root, qualified, dealt=in_place)["folders"]
    return {**entry, "folders": sorted([*(f for f, hit in old.items() if not hit), *written_folders])}
