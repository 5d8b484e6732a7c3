"""Short codes for embedding vectors: product quantisation with equal-average search.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in the codebook of its position. Codebooks start from the vectors with the smallest
ids and follow their parts' averages for a few rounds. All arithmetic is on whole numbers,
so codes don't depend on how Spark deals the rows out.

The nearest entry is found by equal-average search. Two points whose component sums differ
by ``g`` lie at least ``g * g / components`` apart (squared). So entries are sorted by their
sums, and a search that starts at a part's own sum and moves outwards ends, on either side,
at the first entry whose gap alone makes it farther than the best one found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.operators.joins import checked_side
from termgrove.session import cut_lineage
from termgrove.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST_COMPONENT = 1 << 16

_FAR = 1 << 56


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the entry nearest to each point, and its squared distance; ties go to the lower number."""
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, own = sums[order], points.sum(axis=1)
    start = np.searchsorted(sums, own)
    number, best = np.full(len(points), len(entries)), np.full(len(points), _FAR)
    open_rows = {1: np.arange(len(points)), -1: np.arange(len(points))}
    for step in range(len(entries)):
        for side, rows in open_rows.items():
            at = start[rows] + step if side > 0 else start[rows] - 1 - step
            inside = (at >= 0) & (at < len(entries))
            rows, at = rows[inside], at[inside]
            gap = sums[at] - own[rows]
            near = gap * gap <= best[rows] * points.shape[1]
            open_rows[side] = rows = rows[near]
            entry = order[at[near]]
            distance = ((points[rows] - entries[entry]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], entry[better]
        if not len(open_rows[1]) and not len(open_rows[-1]):
            break
    return number, best


def encode_parts(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of whole-number vectors, one column per part, and each part's squared distance.

    ``codebooks`` has one codebook per part: an array of parts by entries by components.
    """
    parts = vectors.reshape(len(vectors), len(codebooks), codebooks.shape[2])
    found = [nearest_entries(parts[:, p], codebooks[p]) for p in range(len(codebooks))]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def decode_parts(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for, in the scale that they were learned in."""
    return np.concatenate([codebooks[p][codes[:, p]] for p in range(len(codebooks))], axis=1)


def whole_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Usable rows, with the vector's components as the whole numbers ``floor(256 * x)``.

    Rows whose vector is null or holds a null or non-finite component go. A component
    beyond 65,536 either way fails the job: squared distances would no longer be exact.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x: Column) -> Column:
        too_large = F.raise_error(F.concat(F.lit("vector component out of range: "), x.cast("string"))).cast("int")
        return F.when(F.abs(x) > LARGEST_COMPONENT, too_large).otherwise(F.floor(x.cast("double") * SCALE).cast("int"))

    return vectors.where(usable).withColumn(vector_col, F.transform(vector_col, whole))


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the given length as a matrix, and which rows have that length."""
    fits = (np.diff(np.asarray(column.offsets)) == width) & (width > 0)
    return column.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(fits.sum(), width), fits


def learn_codebooks(
    whole: DataFrame, id_col: str, vector_col: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks of whole-number vectors: an array of parts by entries by components.

    Entries start as the parts of the ``entries`` vectors with the smallest ids (all, if
    there are fewer). In each round every vector takes part; an entry becomes the average
    of the parts nearest to it, rounded down, and stays as it is without any. Empty vectors
    and those of another length than the first one are left out.
    """
    seeds = [r[0] for r in whole.select(vector_col, id_col).where(F.size(vector_col) > 0).orderBy(id_col, vector_col).limit(entries).collect()]
    if not seeds:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    width = len(seeds[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    first = np.array([s for s in seeds if len(s) == width], dtype=np.int64)
    codebooks = first.reshape(len(first), parts, -1).transpose(1, 0, 2)
    n_entries, size = codebooks.shape[1:]
    cells = parts * n_entries

    for _ in range(rounds):
        current = codebooks

        def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Sums of the parts nearest to each entry, and in the last column their number."""
            sums = np.zeros((cells, size + 1), dtype=np.int64)
            for batch in batches:
                vectors, _ = _matrix(batch.column(0), width)
                cell = (encode_parts(vectors, current)[0] + np.arange(parts) * n_entries).ravel()
                components = vectors.reshape(-1, size)
                for c in range(size):
                    sums[:, c] += np.bincount(cell, weights=components[:, c], minlength=cells).astype(np.int64)
                sums[:, size] += np.bincount(cell, minlength=cells)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "total"])

        rows = whole.select(vector_col).mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
        sums = np.zeros(cells * (size + 1), dtype=np.int64)
        sums[[r[0] for r in rows]] = [r[1] for r in rows]
        sums = sums.reshape(parts, n_entries, size + 1)
        used = sums[:, :, size:] > 0
        codebooks = np.where(used, sums[:, :, :size] // np.maximum(sums[:, :, size:], 1), codebooks)
    return codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def encode_vectors(whole: DataFrame, codebooks: np.ndarray, vector_col: str) -> DataFrame:
    """Replace the vector of each row by ``code`` and ``error``.

    ``code`` has two hex digits per part, the number of its nearest entry; ``error`` is the
    sum of the squared distances. Both are null for vectors of another length than the
    codebooks'.
    """
    width = codebooks.shape[0] * codebooks.shape[2]
    others = [c for c in whole.columns if c != vector_col]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, fits = _matrix(batch.column(vector_col), width)
            code = np.full(len(fits), None, dtype=object)
            error = np.zeros(len(fits), dtype=np.int64)
            codes, distances = encode_parts(vectors, codebooks)
            code[fits] = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            error[fits] = distances.sum(axis=1)
            found = [pa.array(code, pa.string()), pa.array(error, mask=~fits)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *found], names=[*others, "code", "error"])

    schema = whole.select(*others).schema.add("code", "string").add("error", "long")
    return whole.select(*others, vector_col).mapInArrow(encode, schema)


def with_group_total(rows: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """Add the sum of ``value`` over all rows with an equal ``group``, nulls being equal too.

    Groups are summed before anything is dealt out by group. Few sums are broadcast; many
    meet the rows in a shuffle join, with null as a key of its own.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("_group")
    sums = checked_side(rows.groupBy(key).agg(F.sum(value).alias(total)))
    return rows.withColumn("_group", key).join(sums, "_group").drop("_group")


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Learn codebooks from all vectors and encode every one of them.

    Returns ``(vec_id, code, error, label_error, codebooks_sha256)``, one row for each
    usable vector (see :func:`whole_vectors`), repeated ids included. ``label_error`` is the
    sum of the errors over the rows with the same label. A table without usable vectors
    gives no rows.
    """
    whole = whole_vectors(vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")), "vector")
    codebooks = learn_codebooks(whole, "vec_id", "vector")
    coded = encode_vectors(whole, codebooks, "vector").transform(cut_lineage)
    return with_group_total(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings of a tables folder."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))
