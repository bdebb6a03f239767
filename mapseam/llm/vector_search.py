"""Exact top-k search by inner product, with vector-approximation files (Weber and others, 1998).

A page of the file holds one byte per component: the cell in which it lies. The cells bound a
vector's score from both sides, and a search scans nothing else. The k-th best lower bound over
all pages rules out nearly every vector. The few others are then fetched from a table of exact
vectors, the most promising first, until no unread one can beat the k-th score found. Bounds
cannot part copies of a vector, so the file holds each distinct one once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mapseam.frames import aggregate_by, union_all
from mapseam.llm.ragged import Batches
from mapseam.sources.scratch import (
    releasing_scratch,
    stage,
    stage_rare_rows,
    stage_measured,
)

CELLS = 256
PAGE_ROWS = 2048
# At most about this many bytes of pages meet as many of queries in one task.
BLOCK_BYTES = 32 << 20
_QUERY_BATCH_SIZE = 128
# Where bounds cannot part many similar vectors, a task passes its candidates on early.
_CANDIDATES_PER_RANK = 16
_WIDTHS = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}
_QUERY = ["query_id", "variant"]
_ENTRY = ("address", "first_id", "last_id")
_PAGE_SCHEMA = "bytes long, entries binary, cells binary, lowest binary, step binary"
_CANDIDATE_DTYPE = np.dtype(
    [*((n, "i8") for n in ("query", *_ENTRY)), ("lower", "f8"), ("upper", "f8")]
)
_CANDIDATE_SCHEMA = (
    "query_id long, variant long, address long, first_id long, last_id long,"
    " lower double, upper double"
)


class ApproximationFile(NamedTuple):
    """Three tables that can be saved, and searched many times."""

    pages: DataFrame
    # ``address, first_id, last_id, copies, vector`` for each distinct vector.
    exact: DataFrame
    # ``address, vec_id, repeats`` for the rows of the vectors that have copies.
    members: DataFrame


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, vector`` with each component x of ``embedding`` as ``floor(scale * x)``.

    Rows without an id or a vector, or with a null or non-finite component, are left out.
    """
    usable = "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    vector = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return embeddings.filter(usable).selectExpr("bigint(vec_id) AS vec_id", vector)


def build_approximation_file(vectors: DataFrame) -> ApproximationFile:
    """Index all rows of ``quantise``. Components take the least width that holds them all."""
    reach = "coalesce(max(greatest(array_max(vector), ~array_min(vector))), 0)"
    rows, largest = stage_measured(vectors.select("vec_id", "vector"), reach)
    kind = next(name for name, width in _WIDTHS.items() if largest < 1 << 8 * width - 1)
    rows = rows.selectExpr("vec_id", f"CAST(vector AS array<{kind}>) AS vector")
    ids = "min(vec_id) AS first_id", "max(vec_id) AS last_id", "count(*) AS copies"
    distinct = aggregate_by(rows, ["vector"], *ids)
    exact = stage(distinct.selectExpr("monotonically_increasing_id() AS address", "*"))
    piled = rows.join(stage_rare_rows(exact.filter("copies > 1")), "vector")
    members = stage_rare_rows(
        aggregate_by(piled, ["address", "vec_id"], "count(*) AS repeats")
    )
    pages = exact.select(*_ENTRY, "vector").mapInArrow(_build_pages, _PAGE_SCHEMA)
    pages = stage(pages.selectExpr("monotonically_increasing_id() AS page", "*"))
    return ApproximationFile(pages, exact, members)


@releasing_scratch
def top_inner_products(
    queries: DataFrame,
    file: ApproximationFile,
    k: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best vectors, or all if fewer.

    The queries are as ``quantise`` returns them, and their other columns are ignored. A query
    never finds its own id, and ties go to the smaller id. A shorter vector counts as padded with
    zeros. Repeated vectors each take a rank. A repeated query is answered once, and different
    queries under one id each get their own ranks. An empty table gives no rows. A score beyond
    64 bits is an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    asked = queries.selectExpr("vec_id", "xxhash64(vector)", "vector").toDF(
        *_QUERY, "query"
    )
    asked = stage(asked.distinct())
    waiting = stage(find_candidates(file.pages, asked, k, block_bytes))
    rank = "row_number() OVER (PARTITION BY query_id, variant ORDER BY score DESC, vec_id) AS rank"

    def best_of(candidates: DataFrame, *earlier: DataFrame) -> DataFrame:
        scored = _score_candidates(
            fetch_exact(candidates, file.exact).join(asked, _QUERY), file.members, k
        )
        return (
            union_all([scored, *earlier]).selectExpr("*", rank).filter(f"rank <= {k}")
        )

    # After the first k, whatever can still beat the k-th is read at once, which settles the result.
    best = stage(best_of(waiting.filter(f"turn <= {k}")))
    last = best.filter(f"rank = {k}").selectExpr(
        *_QUERY, f"{_ranking_key('score', 'vec_id')} AS kth"
    )
    unread = waiting.filter(f"turn > {k}").join(last, _QUERY, "left")
    certain = best_of(unread.filter("(promise > kth) IS NOT true"), best.drop("rank"))
    return certain.select("query_id", "rank", "vec_id", "score")


def find_candidates(
    pages: DataFrame, asked: DataFrame, k: int, block_bytes: int
) -> DataFrame:
    """Each query's candidates by ``address``, with their bound's ``promise`` and their ``turn``.

    Every block of queries meets every block of pages, and only what its bounds cannot rule out
    leaves a task. Blocks are measured in bytes, so longer vectors make more and not larger ones.
    """
    held = f"8L * size(query) + {2 * k * _CANDIDATE_DTYPE.itemsize}"
    (page_bytes,) = pages.selectExpr("coalesce(sum(bytes), 0)").first()
    (query_bytes,) = asked.selectExpr(f"coalesce(sum({held}), 0)").first()
    down = query_bytes // block_bytes + 1
    cores = pages.sparkSession.sparkContext.defaultParallelism
    across = max(page_bytes // block_bytes + 1, cores // down)
    pages = pages.selectExpr(
        "*",
        f"pmod(xxhash64(page), {across}) AS x",
        f"explode(sequence(0L, {down - 1})) AS y",
    )
    asked = asked.selectExpr(
        "*",
        f"explode(sequence(0L, {across - 1})) AS x",
        f"pmod(xxhash64(query_id, variant), {down}) AS y",
    )
    both = asked.unionByName(pages, allowMissingColumns=True)
    blocks = both.repartitionById(across * down, expr(f"int(x * {down} + y)"))
    found = blocks.sortWithinPartitions("page").mapInArrow(
        partial(_scan_block, k=k), _CANDIDATE_SCHEMA
    )
    bounds = (
        f"{_ranking_key('lower', 'last_id')} AS assured",
        f"{_ranking_key('upper', 'first_id')} AS promise",
    )
    per_query = "PARTITION BY query_id, variant ORDER BY"
    whole = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    turn = f"row_number() OVER ({per_query} promise, address) AS turn"
    return (
        found.selectExpr(*_QUERY, "address", *bounds)
        .selectExpr(
            "*", f"nth_value(assured, {k}) OVER ({per_query} assured {whole}) AS kth"
        )
        .filter("(promise > kth) IS NOT true")
        .selectExpr(*_QUERY, "address", "promise", turn)
    )


def fetch_exact(candidates: DataFrame, exact: DataFrame) -> DataFrame:
    """The candidates with their exact vectors. Nothing else in a search reads one."""
    return candidates.join(exact, "address")


class Page(NamedTuple):
    """The entries of some vectors. A component lies in cell n if it is n steps above the lowest."""

    entries: np.ndarray
    cells: np.ndarray
    lowest: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray, exact: np.ndarray) -> Page:
        """Divide the range of each dimension into equal cells."""
        lowest = exact.min(axis=0)
        above = (exact - lowest).view(np.uint64)
        step = above.max(axis=0) // CELLS + 1
        return cls(
            entries, (above // step).astype(np.uint8), lowest, step.view(np.int64)
        )

    @classmethod
    def read(cls, row: Mapping[str, bytes]) -> Page:
        """Decode a row of the pages."""
        entries, lowest, step = (
            np.frombuffer(row[n], "i8") for n in ("entries", "lowest", "step")
        )
        entries = entries.reshape(-1, len(_ENTRY))
        cells = np.frombuffer(row["cells"], np.uint8)
        return cls(
            entries,
            cells.reshape(len(entries), len(step)).astype(np.float32),
            lowest,
            step,
        )

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term for each pair, and for each query what to add for a lower and an upper bound.

        The terms take one product in single precision, for whose rounding the bounds allow.
        """
        shared = min(queries.shape[1], len(self.step))
        queries = queries[:, :shared]
        lowest = self.lowest[:shared]
        step = self.step[:shared]
        terms = (queries * step).astype(np.float32) @ self.cells[:, :shared].T
        middle = queries @ (lowest + (step - 1) / 2)
        largest = np.abs(queries) @ step * CELLS
        rounding = (largest >= 2**24) * largest * (shared + 2) * 2.0**-23
        rounding += 1e-12 * (np.abs(queries) @ np.abs(lowest.astype(float)) + largest)
        doubt = np.abs(queries) @ (step - 1) / 2 + rounding
        if (doubt >= 2.0**63).any():
            raise OverflowError("an inner product may not fit in 64 bits")
        return terms, middle - doubt, middle + doubt


class TopKCandidates:
    """The candidates whose bounds still allow them among the best ``k`` of some queries."""

    def __init__(self, queries: pa.RecordBatch, k: int) -> None:
        self._keys = queries.select(_QUERY)
        self._ids = queries["query_id"].to_numpy()
        self._vectors = _to_padded_matrix(queries["query"]).astype(float)
        self._k = k
        self._kth_bound, self._kth_id = np.full(len(queries), -np.inf), np.zeros_like(
            self._ids
        )
        self.held = np.empty(0, _CANDIDATE_DTYPE)

    def scan(self, page: Page) -> None:
        """Bound all scores of a page, and hold on to the vectors that can still make the top."""
        terms, low, high = page.bounds(self._vectors)
        _, first, last = page.entries.T
        own = np.flatnonzero((first == last) & np.isin(first, self._ids))
        terms[:, own] = np.where(
            self._ids[:, None] == first[own], -np.inf, terms[:, own]
        )
        floor = self._kth_bound
        if len(first) >= self._k and np.isinf(floor).any():
            floor = np.maximum(floor, np.partition(terms, -self._k)[:, -self._k] + low)
        least = np.nextafter((floor - high - 1).astype(np.float32), -np.inf)
        query, row = np.divmod(np.flatnonzero(terms > least[:, None]), len(first))
        lower, upper = (terms[query, row] + end[query] for end in (low, high))
        fields = query, *page.entries[row].T, np.ceil(lower), np.floor(upper)
        self._admit(np.rec.fromarrays(fields, _CANDIDATE_DTYPE))

    def release(self) -> pa.RecordBatch:
        """Hand over the candidates that are held."""
        held, self.held = self.held, np.empty(0, _CANDIDATE_DTYPE)
        asked = {name: self._keys[name].take(held["query"]) for name in _QUERY}
        return pa.record_batch(
            asked | {name: held[name] for name in _CANDIDATE_DTYPE.names[1:]}
        )

    def _admit(self, new: np.ndarray) -> None:
        held = np.concatenate([self.held, new], dtype=_CANDIDATE_DTYPE)
        held = held[np.lexsort((held["last_id"], -held["lower"], held["query"]))]
        query = held["query"]
        kth = held[np.arange(len(held)) - np.searchsorted(query, query) == self._k - 1]
        kth = kth[kth["lower"] >= self._kth_bound[kth["query"]]]
        self._kth_bound[kth["query"]], self._kth_id[kth["query"]] = (
            kth["lower"],
            kth["last_id"],
        )
        margin = held["upper"] - self._kth_bound[query]
        wins_tie = held["first_id"] <= self._kth_id[query]
        self.held = held[(margin > 0) | (margin == 0) & wins_tie]


def _ranking_key(score: str, key: str) -> str:
    """What sorts a better result first."""
    return f"named_struct('loss', 0D - {score}, 'id', {key})"


def _score_candidates(fetched: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The score of each fetched vector, for each of its rows that can win a tie."""
    terms = "zip_with(query, vector, (q, v) -> coalesce(q * v, 0L))"
    product = f"aggregate({terms}, 0L, (sum, term) -> sum + term)"
    place = "row_number() OVER (PARTITION BY address ORDER BY vec_id) AS place"
    # One of the smaller ids may be the query's own.
    firsts = members.selectExpr("*", place).filter(f"place <= {k + 1}")
    return (
        fetched.selectExpr(*_QUERY, "address", "first_id", f"{product} AS score")
        .join(firsts, "address", "left")
        .selectExpr("*", f"explode(sequence(1, least(coalesce(repeats, 1), {k})))")
        .selectExpr(*_QUERY, "coalesce(vec_id, first_id) AS vec_id", "score")
        .filter("vec_id != query_id")
    )


def _build_pages(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), PAGE_ROWS):
            rows = batch.slice(start, PAGE_ROWS)
            entries = np.column_stack([rows[name].to_numpy() for name in _ENTRY])
            page = Page.of(entries, _to_padded_matrix(rows["vector"]))
            stored = {name: values.tobytes() for name, values in page._asdict().items()}
            yield pa.RecordBatch.from_pylist(
                [{"bytes": sum(map(len, stored.values())), **stored}]
            )


def _scan_block(batches: Batches, k: int) -> Batches:
    """The queries come first and are held, while the pages pass through."""
    shortlists = []
    for batch in batches:
        queries = batch[: batch["page"].null_count]
        for first in range(0, len(queries), _QUERY_BATCH_SIZE):
            shortlists.append(
                TopKCandidates(queries.slice(first, _QUERY_BATCH_SIZE), k)
            )
        for n in range(len(queries), len(batch)):
            page = Page.read(*batch.slice(n, 1).to_pylist())
            for shortlist in shortlists:
                shortlist.scan(page)
                if len(shortlist.held) > _CANDIDATES_PER_RANK * k * _QUERY_BATCH_SIZE:
                    yield shortlist.release()
    yield from (shortlist.release() for shortlist in shortlists)


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of integers as the rows of a matrix, padded with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
