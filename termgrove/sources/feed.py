"""Resolving the file change feed into the corpus that every index job reads.

Inputs
------
``files``: one row per reported change ``(file_id, path, change_type, modified_at,
arrived_at)``. Reports can repeat identically and arrive out of event order.

``lines``: one row per line of a file version ``(file_id, path, byte_offset, line)``.
Lines can be delivered twice; rows equal in ``(file_id, byte_offset)`` are copies.

Rules
-----
* A path's current version is its change with the latest ``modified_at``; ties go to
  the later ``arrived_at``, then the larger ``file_id``. A late report of an older
  version therefore never replaces a newer one. If the winner is a delete, the path
  has no current version.
* A file is visible when its path is exactly ``/corpus/<collection>/<name>`` and the
  name does not start with ``_`` or ``.``.
* A document is named by the file's base name, case-sensitive; files that share a
  base name form one document. ``N`` is the number of distinct names.

Scale notes
-----------
The version choice is an aggregate (``max`` of a struct) rather than a ranked
window, so it combines map-side and never sorts a path's history. The line tables
are joined to the current versions on ``file_id``; Catalyst/AQE pick a broadcast
only when the version list is measured to be small, otherwise a shuffle join with
skew splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.functions.text import base_name, collection_of, is_visible_corpus_path

STRETCH = 1 << 20
_VERSION_ORDER = ("modified_at", "arrived_at", "file_id")


def feed_as_of(files: DataFrame, as_of: Column | str | None) -> DataFrame:
    """Feed rows the feed knew at ``as_of`` (``arrived_at <= as_of``); all rows for None."""
    if as_of is None:
        return files
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return files.filter(F.col("arrived_at") <= bound)


def latest_versions(files: DataFrame) -> DataFrame:
    """One row per path with its winning change, deletes included.

    Columns: ``path, file_id, change_type, modified_at, arrived_at``.
    """
    winner = F.max(F.struct(*[F.col(c) for c in _VERSION_ORDER], F.col("change_type"))).alias("v")
    return files.groupBy("path").agg(winner).select(
        "path",
        F.col("v.file_id").alias("file_id"),
        F.col("v.change_type").alias("change_type"),
        F.col("v.modified_at").alias("modified_at"),
        F.col("v.arrived_at").alias("arrived_at"),
    )


def latest_arrival(files: DataFrame) -> str:
    """The time of the feed's last report, as text; the epoch for an empty feed."""
    last = F.date_format(F.max("arrived_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return files.agg(last.alias("last")).first()["last"] or "1970-01-01T00:00:00Z"


def current_versions(files: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Visible paths with a current (non-delete) version as of a feed time.

    Columns: ``path, doc_id, collection, file_id, modified_at``.
    """
    latest = latest_versions(feed_as_of(files, as_of))
    return latest.filter(
        (F.col("change_type") != "delete") & is_visible_corpus_path(F.col("path"))
    ).select(
        "path",
        base_name(F.col("path")).alias("doc_id"),
        collection_of(F.col("path")).alias("collection"),
        "file_id",
        "modified_at",
    )


def used_lines(versions: DataFrame, lines: DataFrame, stretch: int = 1, with_stretch: bool = False) -> DataFrame:
    """Lines of the given file versions, each ``(file_id, byte_offset)`` once.

    ``versions`` needs ``file_id, path, doc_id`` (and may carry ``collection``). Lines
    within ``stretch`` bytes of a file are dealt to one task: with :data:`STRETCH`, most of a
    file's words are counted before they are sent on, and a huge file is still spread.
    Columns: ``doc_id, path, [collection,] file_id, byte_offset, line``, and ``stretch``, the
    number of the stretch in its file, if asked for.
    """
    keep = [c for c in ("doc_id", "path", "collection") if c in versions.columns]
    # Lines of other versions go before any text is dealt out to drop copies. Dealing by
    # (file_id, byte_offset) spreads even a single huge file evenly, and lets AQE
    # broadcast a small version list or split a skewed file in the join.
    wanted = lines.select("file_id", "byte_offset", "line").join(versions.select("file_id", *keep), "file_id")
    if stretch == 1:
        unique = wanted.repartition("file_id", "byte_offset").dropDuplicates(["file_id", "byte_offset"])
    else:
        near = wanted.withColumn("stretch", F.floor(F.col("byte_offset") / stretch)).repartition("file_id", "stretch")
        unique = near.dropDuplicates(["file_id", "stretch", "byte_offset"])
    return unique.select(*keep, "file_id", "byte_offset", "line", *(["stretch"] if with_stretch else []))


def corpus_lines_of(files: DataFrame, lines: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """The lines the corpus is built from, as of a feed time."""
    return used_lines(current_versions(files, as_of), lines)


def corpus_files_with_line_counts(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Current visible files with ``n_lines`` = distinct byte offsets of the version.

    Columns: ``path, doc_id, file_id, modified_at, n_lines``.
    """
    per_line = (
        lines.select("file_id", "byte_offset")
        .join(versions.select("file_id"), "file_id", "left_semi")
        .distinct()
    )
    counts = per_line.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return versions.join(counts, "file_id", "left").select(
        "path",
        "doc_id",
        "file_id",
        "modified_at",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
    )


def corpus_documents(versions: DataFrame) -> DataFrame:
    """Distinct document names of the corpus (empty documents included): ``doc_id``."""
    return versions.select("doc_id").distinct()


def line_quarantine(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every raw line the corpus does not use, with the first reason that applies.

    Reasons, in order: ``orphan`` (no feed row for the version), ``hidden`` (base name
    starts with ``_`` or ``.``), ``nested`` (deeper than ``/corpus/<collection>/<name>``),
    ``superseded`` (not the current version of its path, or the path is deleted),
    ``duplicate`` (a further copy of a used line). Used lines plus these rows are all
    rows of ``lines``.

    Columns: ``file_id, path, byte_offset, reason``.
    """
    versions = files.select("file_id", F.col("path").alias("feed_path")).dropDuplicates(["file_id"])
    current = current_versions(files).select("file_id", F.lit(True).alias("is_current"))
    tagged = (
        lines.select("file_id", "path", "byte_offset")
        .join(versions, "file_id", "left")
        .join(current, "file_id", "left")
    )
    name = base_name(F.col("feed_path"))
    reason = (
        F.when(F.col("feed_path").isNull(), F.lit("orphan"))
        .when(name.startswith("_") | name.startswith("."), F.lit("hidden"))
        .when(~F.col("feed_path").rlike(r"^/corpus/[^/]+/[^/]+$"), F.lit("nested"))
        .when(F.col("is_current").isNull(), F.lit("superseded"))
    )
    unused = tagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    # Copies of used lines: each (file_id, byte_offset) keeps one copy; the rest are
    # counted map-side and re-emitted, so no window has to sort a file's lines.
    copies = (
        tagged.filter(F.col("is_current"))
        .groupBy("file_id", "byte_offset")
        .agg(F.first("path").alias("path"), F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") > 1)
        .select(
            "file_id",
            "path",
            "byte_offset",
            F.explode(F.sequence(F.lit(2), F.col("n_copies"))).alias("copy"),
        )
        .select("file_id", "path", "byte_offset", F.lit("duplicate").alias("reason"))
    )
    return unused.select("file_id", "path", "byte_offset", "reason").unionByName(copies)


def documents_table(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per document with its whole text.

    Text joins the document's lines with LF: files in byte-wise order of path, lines
    by byte offset; a null line is an empty line; copies of a line appear once.
    ``n_files`` counts the document's files, ``n_lines`` the distinct lines used.

    A document's text is one value, so its lines are gathered into one row; index jobs
    never go through this table and tokenize the line table instead.

    Columns: ``doc_id, text, n_files, n_lines``.
    """
    doc_lines = used_lines(versions, lines)
    gathered = doc_lines.groupBy("doc_id").agg(
        F.array_sort(
            F.collect_list(F.struct("path", "byte_offset", F.coalesce("line", F.lit("")).alias("line")))
        ).alias("parts"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    files_per_doc = versions.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_files"))
    return files_per_doc.join(gathered, "doc_id", "left").select(
        "doc_id",
        F.coalesce(
            F.array_join(F.transform("parts", lambda p: p["line"]), "\n"), F.lit("")
        ).alias("text"),
        F.col("n_files").cast("long").alias("n_files"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
    )


def version_history(files: DataFrame) -> DataFrame:
    """Per path: versions, deletes, first/last change, largest report lag, liveness.

    A path is live unless its latest change is a delete; hidden and nested paths can be.

    Columns: ``path, n_versions, n_deletes, first_change, last_change,
    max_lag_seconds, live``.
    """
    is_delete = F.col("change_type") == "delete"
    lag_micros = F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("modified_at"))
    history = files.groupBy("path").agg(
        F.count_distinct(F.when(~is_delete, F.col("file_id"))).alias("n_versions"),
        F.count_distinct(F.when(is_delete, F.col("file_id"))).alias("n_deletes"),
        F.min("modified_at").alias("first_change"),
        F.max("modified_at").alias("last_change"),
        F.max(lag_micros).alias("max_lag_micros"),
    )
    live = latest_versions(files).where("change_type <> 'delete'").select("path", F.lit(True).alias("live"))
    return history.join(live, "path", "left").select(
        "path",
        "n_versions",
        "n_deletes",
        "first_change",
        "last_change",
        F.floor(F.col("max_lag_micros") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
        F.coalesce(F.col("live"), F.lit(False)).alias("live"),
    )
