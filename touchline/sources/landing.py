"""Read landing folders containing loose JSON files from a collector and extract step output.

Loose files are named `<feed>_<date>.json`. Unrelated files are never opened.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.execution import materialize
from touchline.functions.file_names import FEED_NAMES, feed_of
from touchline.operators.feeds import snapshots_from_extracts, snapshots_from_files
from touchline.operators.keyed import last_per_key, union_by_name, filter_new_keys
from touchline.operators.responses import from_json_lines
from touchline.sources.filesystem import Folder
from touchline.sources.warehouse import Warehouse
from touchline.tables import SNAPSHOTS

_LISTING_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"{{{','.join(FEED_NAMES)}}}_*.json",
}
_SMALL_FILE_SETTINGS = {
    # With Spark's default of 4 MB, a task reads only 32 files and startup overhead dominates.
    "spark.sql.files.openCostInBytes": "256k",
    # Block locations inflate the listing, and data locality does not help with files this small.
    "spark.sql.sources.ignoreDataLocality": "true",
}
_URIS_PER_TASK = 4096


def read_latest_snapshots(
    landing: Warehouse, write_numbers: Iterable[int] | None = None
) -> DataFrame:
    """Read the last-written extracted snapshot per league, feed and day from all or given writes."""
    write_numbers = list(
        landing.writes(SNAPSHOTS) if write_numbers is None else write_numbers
    )
    snapshots = from_json_lines(landing.read_writes(SNAPSHOTS, write_numbers))
    if len(write_numbers) > 1:
        snapshots = last_per_key(
            snapshots, ["league_id", "feed", "snapshot_date"], ["write"]
        )
    return snapshots.drop("write")


class LandingFolder:
    """The current contents of a landing folder: extracts, loose files at any depth, or both.

    Partition folders `league_id=<n>` and `file_id=<n>` in a loose file's path set its league and
    distinguish versions with the same name. `league_id` is the default for paths without a league.
    An extracted snapshot takes precedence over a loose file with the same league and name.
    """

    def __init__(
        self, spark: SparkSession, landing_dir: str, league_id: int | None = None
    ):
        def identify_by_path(files: DataFrame) -> DataFrame:
            league = F.coalesce(_extract_partition_value("league_id"), F.lit(league_id))
            file_id = F.coalesce(_extract_partition_value("file_id"), F.xxhash64("uri"))
            return files.withColumns({"league_id": league, "file_id": file_id})

        root = Folder(spark, landing_dir)
        paths = [landing_dir]
        self.uri = root.uri()
        self._landing = Warehouse.at(spark, landing_dir)
        self._extracts = self._landing.writes(SNAPSHOTS)
        if self._extracts:
            paths = [
                self._landing.path(name)
                for name in root.names()
                if name != SNAPSHOTS.name
            ]
        self._loose = LooseFiles(spark, paths, identify_by_path) if paths else None

    def listing(self) -> DataFrame:
        """List `uri`, `length` and `modified_at` for loose files, and only `uri` for extracts."""
        uris = pa.array(self._extract_uris().values(), pa.string())
        extracts = self._landing.spark.createDataFrame(
            pa.table({"uri": uris})
        ).withColumns(
            {
                "length": F.lit(None).cast("bigint"),
                "modified_at": F.lit(None).cast("timestamp"),
            }
        )
        return (
            union_by_name([extracts, self._loose.listing()])
            if self._loose
            else extracts
        )

    def snapshots(self, subset: DataFrame | None = None) -> DataFrame:
        """Read snapshots from the whole folder, or from a materialized subset of its listing."""
        if not self._extracts:
            return self._loose.snapshots(subset)
        writes = self._extract_uris()
        if subset is not None:
            selected_uris = {
                row.uri for row in subset.filter(F.isnull("length")).collect()
            }
            writes = [number for number, uri in writes.items() if uri in selected_uris]
        extracted = snapshots_from_extracts(
            read_latest_snapshots(self._landing, writes)
        )
        if not self._loose:
            return extracted
        keys = materialize(extracted.select("league_id", "file_name"))
        return union_by_name(
            [
                extracted,
                filter_new_keys(self._loose.snapshots(subset), keys, keys.columns),
            ]
        )

    def require_leagues(self) -> None:
        """Raise if a loose standings or scorers file has no league. Extracts always have one."""
        if self._loose:
            self._loose.require_leagues()

    def _extract_uris(self) -> dict[int, str]:
        return {
            n: f"{self.uri}/{SNAPSHOTS.name}/{name}"
            for n, name in self._extracts.items()
        }


def open_league_folders(
    spark: SparkSession, league_by_folder: Mapping[str, int | None]
) -> LooseFiles:
    """Open the files directly in each folder. Leagues come from the mapping, not folder names."""
    league_by_uri = {
        Folder(spark, folder).uri(): league_id
        for folder, league_id in league_by_folder.items()
    }
    if len(league_by_uri) < len(league_by_folder):
        raise ValueError("A folder is given twice, in different spellings.")
    columns = [
        pa.array(league_by_uri.keys(), pa.string()),
        pa.array(league_by_uri.values(), pa.int64()),
    ]
    league_lookup = spark.createDataFrame(pa.table(columns, ["folder", "league_id"]))

    def identify_by_folder(files: DataFrame) -> DataFrame:
        with_folder = files.withColumn("folder", F.regexp_replace("uri", "/[^/]*$", ""))
        file_id = F.xxhash64("league_id", _extract_file_name())
        return with_folder.join(league_lookup, "folder").withColumn("file_id", file_id)

    return LooseFiles(spark, league_by_folder, identify_by_folder)


class LooseFiles:
    """Snapshot files under the given paths. `identify` adds `league_id` and `file_id` from `uri`."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Iterable[str],
        identify: Callable[[DataFrame], DataFrame],
    ):
        self._spark, self._identify = spark, identify
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path)) for path in paths]
        self._scan = _scan_small_files(spark, escaped_paths)

    def listing(self) -> DataFrame:
        """List each file's `uri`, `length` and `modified_at` without opening it."""
        return union_by_name([self._files().drop("content"), self._empty_files()])

    def snapshots(self, subset: DataFrame | None = None) -> DataFrame:
        """Read snapshots from all files, or from a materialized subset of the listing."""
        if subset is None:
            return self._open(union_by_name([self._files(), self._empty_files()]))
        # Spark pushes down modification time filters, so files outside the range are never opened.
        bounds = subset.agg(
            F.min("modified_at").cast("bigint"), F.max("modified_at").cast("bigint")
        )
        start, end = (F.lit(seconds).cast("bigint") for seconds in bounds.first())
        in_time_range = F.col("modified_at").between(
            *map(F.timestamp_seconds, (start, end + 1))
        )
        non_empty_files = (
            self._files().filter(in_time_range).join(subset, "uri", "left_semi")
        )
        return self._open(
            union_by_name([non_empty_files, subset.filter(F.col("length") == 0)])
        )

    def require_leagues(self) -> None:
        """Require a league for standings and scorers: staging needs it, and their payloads omit it."""
        needs_league = feed_of(_extract_file_name()) != "fixtures"
        missing_league = self._identify(self._uris()).filter(
            needs_league & F.isnull("league_id")
        )
        if example := missing_league.first():
            raise ValueError(
                f"{example.uri} has no league. Give a league_id for its folder."
            )

    def _files(self) -> DataFrame:
        uri = F.col("_metadata.file_path")
        modified_at = F.col("modificationTime")
        return self._scan.select(
            _normalize_uri(uri), "length", modified_at.alias("modified_at"), "content"
        )

    def _empty_files(self) -> DataFrame:
        """Return zero-byte files so they can be reported. Spark lists them but does not scan them."""
        unscanned = self._uris().join(self._files().select("uri"), "uri", "left_anti")
        return unscanned.withColumn("length", F.lit(0).cast("bigint"))

    def _uris(self) -> DataFrame:
        """Return the scan's input file URIs as a DataFrame, without copying them out of the JVM."""
        jvm = self._spark._jvm
        paths = self._scan._jdf.inputFiles()
        uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
        encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        # Use an RDD: a local relation would embed the paths in the plan and be evaluated in planning.
        num_slices = max(
            self._spark.sparkContext.defaultParallelism, len(paths) // _URIS_PER_TASK
        )
        uri_rdd = self._spark._jsc.sc().parallelize(uris, num_slices, encoder.clsTag())
        jdf = self._spark._jsparkSession.createDataset(uri_rdd, encoder).toDF()
        return DataFrame(jdf, self._spark).select(_normalize_uri(F.col("value")))

    def _open(self, files: DataFrame) -> DataFrame:
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        text = F.try_validate_utf8(F.col("content").cast("string"))
        snapshot_files = self._identify(files).select(
            "file_id",
            "league_id",
            _extract_file_name().alias("file_name"),
            F.timestamp_add("MICROSECOND", F.unix_micros("modified_at"), epoch).alias(
                "landed_at"
            ),
            F.coalesce(text, F.lit("")).alias("body"),
        )
        return snapshots_from_files(snapshot_files)


def _scan_small_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return a scan in `spark` that lists and partitions files using `_SMALL_FILE_SETTINGS`.

    A file relation keeps the settings of the session that created it, so it is built in a
    cloned session to leave the caller's settings unchanged.
    """
    cloned_session = spark._jsparkSession.cloneSession()
    for name, value in _SMALL_FILE_SETTINGS.items():
        cloned_session.conf().set(name, value)
    reader = cloned_session.read().format("binaryFile").options(_LISTING_OPTIONS)
    relation = (
        reader.load(spark._jvm.PythonUtils.toSeq(paths))
        .queryExecution()
        .analyzed()
        .relation()
    )
    return DataFrame(spark._jsparkSession.baseRelationToDataFrame(relation), spark)


def _normalize_uri(uri: Column) -> Column:
    return F.replace(uri, F.lit(":///"), F.lit(":/")).alias("uri")


def _extract_partition_value(name: str) -> Column:
    return F.regexp_extract("uri", rf".*/{name}=(-?\d+)/", 1).try_cast("bigint")


def _extract_file_name() -> Column:
    # Escape "+" first: it is literal in a URI, but url_decode treats it as a form-encoded space.
    return F.url_decode(
        F.replace(F.substring_index("uri", "/", -1), F.lit("+"), F.lit("%2B"))
    )
