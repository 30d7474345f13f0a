"""Exact top-k inner product search over a forest of M-trees.

Vectors are randomly partitioned into shards of bounded size. Each shard has its own tree, stored in
a regular table with one row per page. Every query block searches every tree, and Spark merges the
results. Nothing is broadcast, and duplicate vectors or rows do not cause skew.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetally.llm import mtree
from coursetally.llm.tasks import add_library_to_worker_path, with_salt
from coursetally.operators.evaluation import materialize
from coursetally.session import shuffle_partitions

_PAGE_SCHEMA = (
    "shard long, page long, is_leaf boolean, targets array<long>, vectors array<long>, lifts array<double>,"
    " radii array<double>, parent_distances array<double>"
)
_ENTRY_COLUMNS = ("targets", "vectors", "lifts", "radii", "parent_distances")
_RESULT_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("query_id", "query_hash", "vec_id", "score")}
)
_QUERIES_PER_TRAVERSAL = 256


def quantize(embedding: Column, scale: int = 64) -> Column:
    """Quantize each component x to floor(scale * x), or null if that is not finite or overflows a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _assign_groups(
    vectors: DataFrame, group_column: str, group_size: int
) -> tuple[DataFrame, int]:
    """Replace the `ticket` column with a group id in `group_column`. Return the rows and the group count."""
    n_groups = vectors.count() // group_size + 1
    return (
        vectors.withColumn(group_column, F.pmod("ticket", F.lit(n_groups))).drop(
            "ticket"
        ),
        n_groups,
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def build_index(
    vectors: DataFrame, shard_size: int = 16_384, page_size: int = 128
) -> DataFrame:
    """Build M-trees over rows of `vec_id` and integer `vector`, returning one row per page.

    Materialize the index before searching it. Rows with a null id, vector or component are dropped.
    Duplicate rows are all indexed.
    """
    if page_size < 2:
        raise ValueError("A page must hold at least two entries.")

    def build_pages(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        pages = mtree.build_tree(
            shard["vec_id"].to_numpy(), _to_padded_matrix(shard["vector"]), page_size
        )
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(pages)),
                "page": np.arange(len(pages)),
                "is_leaf": [page.is_leaf for page in pages],
                **{
                    name: [getattr(page, name).ravel() for page in pages]
                    for name in _ENTRY_COLUMNS
                },
            }
        )

    add_library_to_worker_path(vectors.sparkSession)
    shards, _ = _assign_groups(
        with_salt(_filter_valid_vectors(vectors)), "shard", shard_size
    )
    return shards.groupBy("shard").applyInArrow(build_pages, _PAGE_SCHEMA)


def _deserialize_page(row: pa.StructScalar) -> mtree.Page:
    entries = {name: row[name].values.to_numpy() for name in _ENTRY_COLUMNS}
    entries["vectors"] = entries["vectors"].reshape(len(entries["targets"]), -1)
    return mtree.Page(row["is_leaf"].as_py(), **entries)


def _search_tree(k: int, page_rows: pa.Table, query_block: pa.Table) -> pa.Table:
    results = []
    if len(page_rows) and len(query_block):
        pages = [
            _deserialize_page(row)
            for row in page_rows.sort_by("page").to_struct_array()
        ]
        n_dims = pages[0].vectors.shape[1]
        ids = query_block["vec_id"].to_numpy()
        hashes = query_block["query_hash"].to_numpy()
        vectors = _to_padded_matrix(query_block["vector"], n_dims)[:, :n_dims]
        for batch in mtree.cluster_vectors(vectors, _QUERIES_PER_TRAVERSAL):
            positions, match_ids, scores = mtree.BestFirstSearch(
                pages, ids[batch], vectors[batch], k
            ).run()
            indices = batch[positions]
            results.append(
                pa.record_batch(
                    [ids[indices], hashes[indices], match_ids, scores],
                    schema=_RESULT_SCHEMA,
                )
            )
    return pa.Table.from_batches(results, _RESULT_SCHEMA)


def top_k(
    index: DataFrame, queries: DataFrame, k: int, block_size: int = 2_048
) -> DataFrame:
    """Find the k indexed rows with the highest inner product for each query (`vec_id`, `vector`).

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, with ties broken by the smaller id.
    Rows with the query's own id are excluded, and fewer than k are returned only if no more are indexed.
    Shorter vectors are zero-padded, and scores saturate at the bounds of a long. Queries containing
    nulls are dropped, identical queries are deduplicated, and distinct queries that share an id are
    ranked separately.
    """
    spark = index.sparkSession
    add_library_to_worker_path(spark)
    queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query_hash", F.xxhash64("vector"))
    )
    queries = materialize(
        queries.withColumn("ticket", F.xxhash64("vec_id", "query_hash"))
    )
    query_blocks, n_blocks = _assign_groups(queries, "block", block_size)
    (max_shard_id,) = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()

    def fan_out(df: DataFrame, id_column: str, max_id: int):
        # Tasks are compute-heavy for their input size, so fix the partition count instead of leaving it to AQE.
        n_tasks = max(shuffle_partitions(spark), max_shard_id + 1)
        replicated = df.withColumn(
            id_column, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max_id)))
        )
        return replicated.repartition(n_tasks, "shard", "block").groupBy(
            "shard", "block"
        )

    cogrouped = fan_out(index, "block", n_blocks - 1).cogroup(
        fan_out(query_blocks, "shard", max_shard_id)
    )
    candidates = cogrouped.applyInArrow(
        lambda page_rows, query_block: _search_tree(k, page_rows, query_block),
        "query_id long, query_hash long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = candidates.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)
