"""A folder of keyed Parquet tables published by atomic commits.

Layout under the store root::

    tables/<name>/<version>/                   Parquet files of one table version
    tables/<name>/<version>/key_range=<start>/ those of the keys from a start up to the next
    commits/<seq>.json                         manifest: table name -> folders, plus marks

Writers put new table versions next to the old ones and then publish them all
at once by creating the next manifest; readers take the newest manifest, so
they never see half a batch. Tables a commit does not touch keep their previous
version. Large keyed tables are stored by ranges of their key, each with a folder
that the manifest names, so a small change rewrites only the ranges it falls into.
Ranges are cut where the table's own keys lie, to hold about equally many rows, however
the ids are spread; one that has outgrown this is cut anew when it is next written.
A range may keep edited rows in a folder beside its own until they are many; they stand
in place of the rows with the same key.
Manifests are written through the Hadoop file-system API, so the store
works on any shared file system Spark can reach.

This is a thin convention for plain Parquet; a table format with ``MERGE INTO``
would replace it where one is available.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.operators.insights import INSIGHT_NAMES
from reelstats.sources.files import SharedFolder

_SEQ_WIDTH = 12
#: Rows that a new range of keys holds, and bytes from which a range is cut anew.
RANGE_ROWS, RANGE_BYTES = 10_000_000, 1 << 30
#: Bytes of edited rows, as a share of their ranges', from which the ranges are written anew.
EDITS_SHARE = 0.25
_MOST_CUTS = 4096
_RANGE = "key_range"
#: Tables stored by ranges of their key that read best first by another column.
_BEST_BY = {"best_movies": "average"}
_LOWEST = -(2**63)
# A local file system's rename may replace a file: one commit at a time here.
_COMMITTING = threading.Lock()


class StoreMoved(RuntimeError):
    """Another writer has committed since the job read the store."""


# A key range: its folder, or with edited rows beside it the folders ``rows`` and ``edits`` and the name of the ``key``.
Range = str | dict[str, str]
# A table in a manifest: its folder, or each key range by the range's start.
Folders = str | dict[str, Range]


def _rows_folder(held: Range) -> str:
    return held if isinstance(held, str) else held["rows"]


def _range_start(key: str, starts: Iterable[int]) -> Column:
    """Start of the range that a key falls into; null keys lie in the first."""
    def search(part: list[int]) -> str:
        if len(part) == 1:
            return f"{part[0]}L"
        middle = len(part) // 2
        return f"if({value} < {part[middle]}L, {search(part[:middle])}, {search(part[middle:])})"

    value = f"coalesce(`{key}`, {_LOWEST}L)"
    return F.expr(search(sorted(starts)))


def _cuts(rows: DataFrame, key: str) -> set[int]:
    """Keys that cut the rows into ranges of about equally many."""
    parts = min(rows.count() // RANGE_ROWS, _MOST_CUTS)
    if parts < 2:
        return set()
    shares = [i / parts for i in range(1, parts)]
    return set(rows.agg(F.percentile_approx(key, shares, 100 * parts)).first()[0])


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = SharedFolder(spark, f"{self.root}/commits")
        # Of the folders written here, so that reading them back needs no look at their files.
        self._schemas: dict[str, StructType] = {}

    # -- manifests -------------------------------------------------------
    def _sequences(self) -> list[int]:
        return sorted(
            int(n[:-5]) for n in self._commits.names() if n.endswith(".json") and n[:-5].isdigit()
        )

    def _manifest(self, seq: int) -> dict:
        return self._commits.read_json(f"{seq:0{_SEQ_WIDTH}d}.json")

    def latest(self) -> dict | None:
        """The newest manifest, or None for an empty store."""
        seqs = self._sequences()
        return self._manifest(seqs[-1]) if seqs else None

    def snapshot(self) -> dict:
        """The newest manifest; for an empty store, one without tables."""
        return self.latest() or {"seq": 0, "tables": {}, "marks": {}}

    def manifests(self) -> list[dict]:
        return [self._manifest(s) for s in self._sequences()]

    # -- tables ----------------------------------------------------------
    def write_table(self, name: str, df: DataFrame) -> str:
        """Write a new, not yet published version of ``name``; returns its folder."""
        path = f"{self.root}/tables/{name}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        self._schemas[path] = df.schema
        return path

    def touched_ranges(self, name: str, rows: DataFrame, key: str, base: dict) -> set[str]:
        """The key ranges of a table, as ``base`` has it, that the keys of ``rows`` fall into."""
        held = self.folders(name, base)
        if not isinstance(held, dict) or len(held) == 1:
            return set(held) if isinstance(held, dict) else {str(_LOWEST)}
        return {str(r[0]) for r in rows.select(_range_start(key, map(int, held))).distinct().collect()}

    def write_ranges(self, name: str, df: DataFrame, key: str, base: dict, ranges: set[str]) -> Folders:
        """Replace the given key ranges of a table by ``df``, not yet published.

        ``ranges`` are those that :meth:`touched_ranges` found for all keys of ``df``. The other
        ranges keep the folders they have in the manifest ``base``. A table that isn't
        stored by ranges yet is replaced whole.
        """
        held = self.folders(name, base)
        old = held if isinstance(held, dict) else {str(_LOWEST): held} if held else {}
        starts = {int(r) for r in ranges}
        large = [int(r) for r in ranges if r in old and self._commits.size(_rows_folder(old[r])) > RANGE_BYTES]
        if large or not old:
            crowded = df.where(_range_start(key, starts).isin(large)) if large else df
            starts |= _cuts(crowded, key)
        own = self._write_by_range(name, df, key, starts)
        kept = {r: f for r, f in old.items() if r not in ranges}
        return kept | own or self.write_table(name, df)

    def _write_by_range(self, name: str, df: DataFrame, key: str, starts: set[int]) -> dict[str, str]:
        """Write rows to a folder for each range that has any."""
        path = f"{self.root}/tables/{name}/v-{uuid.uuid4().hex}"
        ranged = df.withColumn(_RANGE, _range_start(key, starts))
        if len(starts) > 1:
            ranged = ranged.hint("rebalance", F.col(_RANGE))
        ranged.write.mode("errorifexists").partitionBy(_RANGE).parquet(path)
        own = {
            n.split("=", 1)[1]: f"{path}/{n}"
            for n in SharedFolder(self.spark, path).names() if n.startswith(f"{_RANGE}=")
        }
        self._schemas |= dict.fromkeys(own.values(), df.schema)
        return own

    def has_room_for_edits(self, name: str, base: dict, ranges: set[str]) -> bool:
        """Whether edited rows are better kept beside the given key ranges than written into them."""
        held = self.folders(name, base)
        if not isinstance(held, dict) or not ranges <= held.keys():
            return False
        edits = {r: held[r]["edits"] for r in ranges if isinstance(held[r], dict)}
        return self.size(edits) <= EDITS_SHARE * self.size({r: held[r] for r in ranges})

    def size(self, folders: Folders) -> int:
        """Bytes of a table, edited rows beside it left out."""
        held = [folders] if isinstance(folders, str) else folders.values()
        return sum(self._commits.size(_rows_folder(f)) for f in held)

    def write_edits(self, name: str, edits: DataFrame, key: str, base: dict, ranges: set[str]) -> Folders:
        """Put whole rows in place of the stored ones with their keys, not yet published.

        Only the ranges' edited rows are written, not the others. ``ranges`` are as in
        :meth:`write_ranges`; :meth:`has_room_for_edits` must hold for them.
        """
        held = self.folders(name, base)
        earlier = [held[r]["edits"] for r in ranges if isinstance(held[r], dict)]
        if earlier:
            edits = self._scan(earlier).join(edits.select(key), key, "left_anti").unionByName(edits)
        own = self._write_by_range(name, edits, key, {int(r) for r in ranges})
        return held | {r: {"rows": _rows_folder(held[r]), "edits": f, "key": key} for r, f in own.items()}

    def write_all_ranges(self, name: str, df: DataFrame, key: str) -> Folders:
        """Write a whole table in key ranges, not yet published."""
        return self.write_ranges(name, df, key, {"tables": {}}, {str(_LOWEST)})

    def folders(self, name: str, manifest: dict | None = None) -> Folders | None:
        m = manifest if manifest is not None else self.latest()
        if not m:
            return None
        return m["tables"].get(name)

    def open(self, folders: Folders, ranges: set[str] | None = None,
             near: DataFrame | None = None) -> DataFrame | None:
        """Rows below the given folders; with ``ranges``, None where none of them is stored.

        A table that is not stored by ranges is read whole. ``near``, a column of keys, leaves
        out all rows with others before anything else is done with them.
        """
        held = [folders] if isinstance(folders, str) else [
            f for n, f in folders.items() if ranges is None or n in ranges
        ]
        if not held:
            return None

        def scan(paths: list[str]) -> DataFrame:
            found = self._scan(paths)
            return found if near is None else found.join(near, near.columns, "left_semi")

        rows = scan([_rows_folder(f) for f in held])
        edited = [f for f in held if isinstance(f, dict)]
        if not edited:
            return rows
        edits, key = scan([f["edits"] for f in edited]), edited[0]["key"]
        return rows.join(edits.select(key), key, "left_anti").unionByName(edits)

    def _scan(self, paths: list[str]) -> DataFrame:
        known = self._schemas.get(paths[0])
        return (self.spark.read.schema(known) if known else self.spark.read).parquet(*paths)

    def read(self, name: str, manifest: dict | None = None, ranges: set[str] | None = None,
             near: DataFrame | None = None) -> DataFrame | None:
        """A stored table, or those of its key ranges; None if nothing of it is stored.

        With ``near``, only the rows whose keys are listed there.
        """
        folders = self.folders(name, manifest)
        found = None if folders is None else self.open(folders, ranges, near)
        if found is None or ranges is not None or name not in _BEST_BY:
            return found
        return found.orderBy(F.desc_nulls_last(_BEST_BY[name]))

    def mark(self, key: str, manifest: dict | None = None):
        """Value of a progress mark (for example a stream's last batch), or None."""
        m = manifest if manifest is not None else self.latest()
        return (m or {}).get("marks", {}).get(key)

    def update(self, job: Callable[[dict], tuple[dict[str, Folders], dict] | None]) -> int:
        """Run a job on one manifest and commit what it returns (tables and marks).

        When another writer commits meanwhile, the job runs again on the newer
        manifest, so neither loses what the other stored. A job that returns
        None changes nothing. Returns the sequence number of the result.
        """
        while True:
            base = self.snapshot()
            changed = job(base)
            if changed is None:
                return base["seq"]
            try:
                return self.commit(*changed, base=base)
            except StoreMoved:
                continue

    def commit(self, tables: dict[str, Folders], marks: dict | None = None,
               base: dict | None = None) -> int:
        """Publish table versions (name -> folders) and progress marks together.

        Returns the new sequence number. Tables and marks not named keep their
        previous values. With ``base``, the manifest the tables were made from,
        the commit is refused (:class:`StoreMoved`) if a newer one exists.
        """
        with _COMMITTING:
            previous = self.snapshot()
            if base is not None and base["seq"] != previous["seq"]:
                raise StoreMoved(f"commit {previous['seq']} followed {base['seq']}")
            seq = previous["seq"] + 1
            manifest = {
                "seq": seq,
                "tables": previous["tables"] | tables,
                "marks": previous.get("marks", {}) | (marks or {}),
            }
            if not self._commits.write_json(f"{seq:0{_SEQ_WIDTH}d}.json", manifest):
                raise StoreMoved(f"commit {seq} lost a race with another writer")
        return seq


def read_insight(store: SnapshotStore, name: str) -> DataFrame:
    """Unfiltered scan of one stored insight from the newest commit."""
    if name not in INSIGHT_NAMES:
        raise ValueError(f"unknown insight {name!r}; expected one of {INSIGHT_NAMES}")
    df = store.read(name)
    if df is None:
        raise LookupError(f"insight {name!r} has not been stored yet")
    return df
