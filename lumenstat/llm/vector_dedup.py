"""Near-duplicate vectors by an exact range join in the angle, which is a metric.

A few vectors serve as pivots, and every vector lives in the cell of its nearest pivot.
Two linked vectors are at most the limiting angle t apart.  By the triangle inequality a
vector can only have links into the cell of a pivot that is at most 2t farther away than
its own, so it visits just those cells.  Cells are then joined independently, in blocks
of bounded size, and each block returns counts and a group for its vectors, not pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.llm.common import Stage, block_links, connected_components
from lumenstat.sources.tables import read_table

#: Cosine that links two vectors.
COSINE = 0.98

#: Vectors of a block, and the most pivots there are.
BLOCK, MAX_PIVOTS = 1500, 256


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return np.arccos(np.clip(unit @ pivots.T, -1, 1))


def into_cells(vectors: DataFrame, pivots: np.ndarray, cosine: float) -> DataFrame:
    """Each vector once for its own cell (``home``) and once for each cell that it visits."""
    reach = 2 * np.arccos(cosine) + 1e-9

    def cells(column: pd.Series) -> pd.Series:
        found = []
        for lengths, part in column.groupby(column.map(len)):
            if lengths != pivots.shape[1]:                 # other dimensions have one cell of their own
                found.append(pd.Series([[0]] * len(part), part.index))
                continue
            angles = _angles(_matrix(part), pivots)
            own = angles.argmin(axis=1)
            near = angles <= angles.min(axis=1, keepdims=True) + reach
            near[np.arange(len(own)), own] = False
            found.append(pd.Series([[h, *np.flatnonzero(v).tolist()] for h, v in zip(own.tolist(), near, strict=True)],
                                   part.index))
        return pd.concat(found).reindex(column.index) if found else column

    at = F.pandas_udf(cells, "array<int>")
    return (vectors.withColumn("cells", at("embedding"))
            .select("*", F.posexplode("cells").alias("visit", "cell"))
            .withColumn("home", F.col("visit") == 0).drop("visit", "cells"))


def _join_block(cosine: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        home, other = rows[rows["role"] == 0], rows[rows["role"] == 1]
        empty = pd.DataFrame({"id": [], "links": [], "root": []}).astype(np.int64)
        if home.empty or other.empty:
            return empty
        a, b = _matrix(home["embedding"]), _matrix(other["embedding"])
        a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))   # no overflow in the squares
        scale = np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)[None, :]
        id_a, id_b = home["vec_id"].to_numpy(), other["vec_id"].to_numpy()
        near = (a @ b.T / scale >= cosine) & (id_a[:, None] != id_b[None, :])
        links = near @ other["copies"].to_numpy().astype(np.float64)
        i, j = np.nonzero(near)
        if not len(i):
            return empty
        found = block_links(id_a[i], id_b[j]).rename(columns={"a": "id", "b": "root"}).assign(links=0)
        counted = pd.DataFrame({"id": id_a, "links": links.astype(np.int64), "root": id_a})
        return pd.concat((found, counted[counted["links"] > 0]), ignore_index=True)[["id", "links", "root"]]
    return run


def near_vectors(vectors: DataFrame, stage: Stage, cosine: float = COSINE) -> DataFrame:
    """Link vectors ``(vec_id, embedding, label)`` of equal label at ``cosine`` or more.

    Returns for every row ``vec_id``, ``n_links``, ``component_id`` (the smallest
    ``vec_id`` reachable by links) and ``kept``.  Vectors that are null, empty or zero,
    that hold nulls, NaN or infinities, or that have no label are linked with nothing; so
    are vectors of different dimensions.
    """
    usable = F.expr("""label is not null and embedding is not null
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
        and exists(embedding, x -> x <> 0)""")
    rows = vectors.select("vec_id", "label", "embedding")
    # Equal vectors act as one, the one with the smallest id.
    distinct = stage(rows.where(usable).groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    sample = (distinct.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding")
              .limit(int(np.clip(-(-largest // BLOCK), 1, MAX_PIVOTS))).toPandas()["embedding"])
    pivots = np.zeros((1, 1))
    if len(sample):
        pivots = _matrix(sample[sample.map(len) == len(sample.iloc[0])])
        pivots /= np.linalg.norm(pivots / np.abs(pivots).max(axis=1, keepdims=True), axis=1, keepdims=True) \
            * np.abs(pivots).max(axis=1, keepdims=True)

    cell = ["label", "size", "cell"]
    placed = stage(into_cells(distinct, pivots, cosine).withColumn("size", F.size("embedding")), "cells")
    blocks = placed.groupBy(*cell).agg(
        F.ceil(F.count_if("home") / BLOCK).cast("int").alias("homes"), F.ceil(F.count("*") / BLOCK).cast("int").alias("others"))
    dealt = placed.join(blocks, cell)

    def role(number: int, own: str, partners: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.greatest(own, F.lit(1))).cast("int")
        every = F.explode(F.expr(f"if({partners} > 0, sequence(0, {partners} - 1), array())"))
        part = dealt.where("home") if number == 0 else dealt
        return (part.withColumn("mine", mine).withColumn("every", every)
                .select(*cell, "vec_id", "embedding", "copies", F.lit(number).alias("role"),
                        F.col("mine" if number == 0 else "every").alias("i"),
                        F.col("every" if number == 0 else "mine").alias("j")))

    found = stage(role(0, "homes", "others").unionByName(role(1, "others", "homes"))
                  .groupBy(*cell, "i", "j").applyInPandas(_join_block(cosine), "id long, links long, root long"), "found")
    groups = connected_components(stage, found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = (distinct.join(links, distinct["vec_id"] == links["id"], "left").drop("id")
              .join(groups, F.col("vec_id") == groups["id"], "left")
              .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")))
    return (rows.join(result, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and survivor flag for every row of the embeddings table."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), Stage(spark, "vector-dedup"))
