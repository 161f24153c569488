"""Inner-product nearest neighbour search using binary quantisation (RaBitQ; Gao and Long, 2024).

Each vector is centred, randomly rotated and quantised to one sign bit per dimension. Together with two scalars,
these bits give an unbiased estimate of its inner product with any query, and an error bound. Only vectors whose
upper bound could place them in a query's top k are scored exactly.

Neither side is broadcast. Both are partitioned into blocks, and each pair of blocks is one task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from feedmill.llm.batches import to_binary_array, flatten_bytes
from feedmill.llm.frames import materialize_with_cleanup
from feedmill.operators.ranking import top_k

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class BinaryQuantisedIndex:
    """A RaBitQ vector index.

    `entries` holds each vector with its `code`, `scale` and `error`. `centres` maps each embedding size to its centroid.
    """

    entries: DataFrame
    centres: dict[int, np.ndarray]
    seed: int


def build_index(vectors: DataFrame, seed: int = 0) -> BinaryQuantisedIndex:
    """Build an index from the valid `(vec_id, embedding)` rows.

    Rows are skipped if the id is null or the vector is null, empty, all zeros, or has a null or non-finite
    component. Duplicate rows are all indexed, and other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    means = (
        valid_vectors.select("dim", posexplode("embedding"))
        .groupBy("dim", "pos")
        .agg(expr("float(avg(col)) AS mean"))
        .groupBy("dim")
        .agg(expr("sort_array(collect_list(struct(pos, mean))).mean"))
    )
    centroids = {dim: np.array(mean) for dim, mean in means.collect()}

    def quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations = {dim: _random_rotation(dim, seed) for dim in centroids}
        for batch in batches:
            for dim in batch["dim"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["dim"], dim))
                quantised = _quantise(
                    (_to_matrix(rows["embedding"], dim) - centroids[dim])
                    @ rotations[dim]
                )
                yield pa.record_batch(
                    dict(zip(rows.column_names, rows.columns)) | quantised
                )

    entries = valid_vectors.mapInArrow(
        quantise_batches,
        f"{valid_vectors.schema.toDDL()}, code binary, scale double, error double",
    )
    return BinaryQuantisedIndex(materialize_with_cleanup(entries), centroids, seed)


def search(
    index: BinaryQuantisedIndex,
    queries: DataFrame,
    k: int,
    sigmas: float = 2.5,
    block_rows: int = 8192,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for the top `k` inner products found per `(vec_id, embedding)` query.

    Scores are exact, in double precision, and ties go to the smaller id. A true neighbour is missed only if its
    score is underestimated by more than `sigmas` standard errors. Candidates are all indexed rows with the query's
    dimension and a different id; if there are fewer than `k`, all are returned. Invalid queries (see `build_index`)
    and empty inputs return no rows. Queries are deduplicated by id, keeping the lexicographically smallest vector.
    """
    centroids, seed = index.centres, index.seed
    unique_queries = materialize_with_cleanup(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    n_row_blocks, n_query_blocks = (
        df.count() // block_rows + 1 for df in (index.entries, unique_queries)
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        # Salt the hash with the file row index so that duplicate rows are distributed evenly across blocks.
        return (
            df.withColumn(
                block_col,
                pmod(xxhash64("vec_id", "_metadata.row_index"), n_blocks).cast("int"),
            )
            .withColumn("dim", size("embedding"))
            .withColumn(
                other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
            )
            .groupBy("dim", "row_block", "query_block")
        )

    def search_tile(key, entries, tile_queries):
        if not len(entries) or not len(tile_queries):
            return _RESULT_SCHEMA.empty_table()
        dim = key[0].as_py()
        return _search_block(
            entries,
            tile_queries,
            centroids[dim],
            _random_rotation(dim, seed),
            k,
            sigmas,
        )

    candidates = (
        group_by_tile(
            index.entries, "row_block", n_row_blocks, "query_block", n_query_blocks
        )
        .cogroup(
            group_by_tile(
                unique_queries, "query_block", n_query_blocks, "row_block", n_row_blocks
            )
        )
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")
    )
    neighbours = top_k(
        candidates, k, [desc("score"), "vec_id"], per=["query_id"], place="rank"
    )
    return neighbours.select("query_id", "rank", "vec_id", "score")


def estimate_inner_products(
    entries: pa.Table, queries: np.ndarray, centroid: np.ndarray, rotation: np.ndarray
) -> np.ndarray:
    """Estimate the inner product of each query with each entry from the entry's binary code and scale."""
    codes = flatten_bytes(entries["code"].combine_chunks())[0].reshape(len(entries), -1)
    signs = np.unpackbits(codes, axis=1, count=len(centroid)) * 2.0 - 1.0
    return (queries @ rotation @ signs.T) * entries["scale"].to_numpy() + (
        queries @ centroid
    )[:, None]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    ).selectExpr("bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS dim")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().astype(np.float64).reshape(-1, dim)


def _random_rotation(dim: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def _quantise(rotated: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
    """Quantise rotated vectors to packed sign bits (`code`).

    `scale` converts a dot product with the signs into an estimate; `error` is its standard error for a unit query.
    """
    dim = rotated.shape[1]
    squared_norms = (rotated**2).sum(axis=1)
    l1_norms = np.abs(rotated).sum(axis=1)
    scale = np.divide(
        squared_norms, l1_norms, out=np.zeros(len(rotated)), where=l1_norms > 0
    )
    codes = np.packbits(rotated > 0, axis=1)
    return {
        "code": to_binary_array(
            codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        ),
        "scale": scale,
        "error": np.sqrt(
            np.maximum(dim * scale**2 - squared_norms, 0) / max(dim - 1, 1)
        ),
    }


def _search_block(
    entries: pa.Table,
    queries: pa.Table,
    centroid: np.ndarray,
    rotation: np.ndarray,
    k: int,
    sigmas: float,
) -> pa.Table:
    ids = entries["vec_id"].to_numpy()
    errors = entries["error"].to_numpy()
    vectors = _to_matrix(entries["embedding"], len(centroid))
    query_vectors = _to_matrix(queries["embedding"], len(centroid))
    # The second term allows for floating-point rounding when the quantisation error is zero.
    margins = sigmas * errors + 1e-9 * (
        np.linalg.norm(vectors, axis=1) + np.linalg.norm(centroid)
    )
    estimates = (
        estimate
        for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE)
        for estimate in estimate_inner_products(
            entries,
            query_vectors[start : start + _QUERY_BATCH_SIZE],
            centroid,
            rotation,
        )
    )
    results = []
    for query_id, query, estimate in zip(
        queries["vec_id"].to_numpy(), query_vectors, estimates
    ):
        candidates = np.flatnonzero(ids != query_id)
        if len(candidates) > 2 * k:
            # Score the top estimates exactly, then prune other candidates whose upper bound is below the k-th best score.
            shortlist = candidates[
                np.argpartition(estimate[candidates], -2 * k)[-2 * k :]
            ]
            score_threshold = np.sort(vectors[shortlist] @ query)[-k]
            keep_mask = estimate + margins * np.linalg.norm(query) >= score_threshold
            keep_mask[shortlist] = True
            candidates = candidates[keep_mask[candidates]]
        # Sum row by row so that identical vectors get identical scores regardless of their position.
        scores = (vectors[candidates] * query).sum(axis=1)
        top_idx = np.lexsort((ids[candidates], -scores))[:k]
        results.append(
            (np.full(len(top_idx), query_id), ids[candidates[top_idx]], scores[top_idx])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )
