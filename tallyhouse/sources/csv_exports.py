"""Lossless exports as standard headerless CSV that any bulk loader can read.

Records end in LF. Null is an empty field. Strings are double-quoted, with inner quotes doubled,
if they are empty or contain a comma, a quote or a line break. Whitespace is preserved,
backslashes are literal, and timestamps have microsecond precision.

Each export is written to a numbered subdirectory of a fixed *export root*, where
``manifest.json`` lists the files of the current export as
``{"export": NAME, "entries": [{"url": FILE, "mandatory": true}]}``. A loader that uses the
manifest always sees exactly one complete export, regardless of any other files under the root.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import folders
from tallyhouse.folders import OwnedFolder

# Most loaders read each file in one task, as quoted line breaks make it hard to split.
RECORDS_PER_FILE = 2_000_000
MANIFEST = "manifest.json"

_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_EXPORT_NAME_PATTERN = re.compile(r"export-([0-9]{8})-")


def export_csv(
    df: DataFrame, export_root: str, records_per_file: int = RECORDS_PER_FILE
) -> str:
    """Write and publish ``df`` as the current export at ``export_root``. Return its directory."""
    spark = df.sparkSession
    # Fail early if an existing manifest does not belong to an export.
    _read_manifest(spark, export_root)
    export_dir = write_export(df, export_root, records_per_file).path
    file_names = (
        name for name in folders.files(spark, export_dir) if name.endswith(".csv")
    )
    qualified_dir = folders.qualify_path(spark, export_dir)
    entries = [
        {"url": f"{qualified_dir}/{name}", "mandatory": True} for name in file_names
    ]
    manifest = {"export": export_dir.rpartition("/")[2], "entries": entries}
    folders.write_text_atomic(
        spark, f"{export_root}/{MANIFEST}", json.dumps(manifest, indent=1)
    )
    return export_dir


def write_export(
    df: DataFrame, export_root: str, records_per_file: int = RECORDS_PER_FILE
) -> OwnedFolder:
    """Write ``df`` to the next numbered directory under ``export_root`` without publishing it.

    A new directory cannot contain files from an earlier export, and loaders still reading the
    earlier export are unaffected.
    """
    spark = df.sparkSession
    latest_version = max(
        (version for version, _ in _list_exports(spark, export_root)), default=0
    )
    folder = OwnedFolder(spark, export_root, f"export-{latest_version + 1:08d}")
    try:
        writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=records_per_file)
        writer.csv(folder.path, mode="append")
    except Exception:
        folder.remove()
        raise
    return folder


def list_current_files(spark: SparkSession, export_root: str) -> list[str]:
    """List the files of the current export at ``export_root``."""
    if not (manifest := _read_manifest(spark, export_root)):
        raise FileNotFoundError(f"There is no finished export at {export_root}")
    return [entry["url"] for entry in manifest["entries"]]


def list_stale_exports(spark: SparkSession, export_root: str) -> dict[str, str]:
    """Map each non-current export directory to 'superseded' if older or 'abandoned' if newer.

    The library never deletes them. Pass them to a retention job while no export is running.
    """
    manifest = _read_manifest(spark, export_root)
    current_path = f"{export_root.rstrip('/')}/{manifest['export'] if manifest else ''}"
    stale_paths = (
        path for _, path in _list_exports(spark, export_root) if path != current_path
    )
    return {
        path: "superseded" if path < current_path else "abandoned"
        for path in stale_paths
    }


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read exported files into ``schema`` by position. A malformed record fails the job."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, columnPruning=False)
        .options(mode="FAILFAST", unescapedQuoteHandling="RAISE_ERROR")
        # Empty fields are read as this sentinel and become null, while "" and \N remain strings.
        .option("nullValue", uuid.uuid4().hex)
        .csv(path)
    )


def _read_manifest(spark: SparkSession, export_root: str) -> dict | None:
    path = f"{export_root}/{MANIFEST}"
    if not folders.exists(spark, path):
        return None
    manifest = json.loads(folders.read_text_file(spark, path))
    if not isinstance(manifest, dict) or not _EXPORT_NAME_PATTERN.match(
        str(manifest.get("export"))
    ):
        raise FileExistsError(f"{path} is not the manifest of an export")
    return manifest


def _list_exports(spark: SparkSession, export_root: str) -> list[tuple[int, str]]:
    matches = map(
        _EXPORT_NAME_PATTERN.match, folders.list_subfolders(spark, export_root)
    )
    return [
        (int(match[1]), f"{export_root.rstrip('/')}/{match.string}")
        for match in matches
        if match
    ]
