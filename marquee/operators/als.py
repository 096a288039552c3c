"""Explicit-feedback alternating least squares with count-weighted regularisation.

The method is that of Zhou et al., "Large-Scale Parallel Collaborative Filtering for the Netflix
Prize" (2008). It is implemented as grouped DataFrame steps because the site needs four things that
``pyspark.ml``'s estimator lacks: 64-bit ids, warm starts from given vectors, double precision, and
skew handling that spreads a heavily rated movie or a shared account over many tasks.

Users and movies are each hash-partitioned into blocks with a bounded number of ratings. A step
replicates every vector of one side, once, to each block of the other side that needs it and refits
that side there. The replicas are many times the size of the model, so the blocks are processed in
sequential batches (*waves*), and only one wave's replicas are on disk at a time.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.least_squares import PAIR_COLUMNS, solve_block, solve_equations
from marquee.functions.vectors import (
    from_matrix,
    pack_vectors,
    to_matrix,
    unpack_vectors,
)
from marquee.operators.joins import build_key_filter, lookup_join, union_all
from marquee.operators.statistics import filter_finite_scores
from marquee.runtime import (
    run_concurrently,
    apply_materialized_steps,
    materialize,
    get_task_count,
    temporary,
)

# Hyperparameters of the production model.
N_FACTORS = 200
ITERATIONS = 5
REG_PARAM = 0.1
SEED = 42

# A block's task holds at most one vector per rated pair; this caps their total element count.
_NUMBERS_PER_BLOCK = 2**26
# Memory overhead of the pair itself, which is significant when vectors are short.
_VALUES_PER_PAIR = 8
_MIN_BLOCK_PAIRS = 4096
_PAIRS_PER_BUNDLE = 1024
_COPIES_PER_TASK = 4096
_WAVE_BLOCKS_PER_CORE = 2
# Every wave scans the other side's vectors, so past this limit the wave size grows instead.
_MAX_WAVES = 16
_OPPOSITE_SIDE = {"uid": "mid", "mid": "uid"}


class Factors(NamedTuple):
    """User factors (uid, n_ratings, features) and movie factors (mid, n_ratings, features)."""

    users: DataFrame
    movies: DataFrame


class TrainingSet:
    """Ratings with a finite score, partitioned into blocks once for reuse across fits.

    Duplicate rows each count. ``n_factors`` is the largest model size to be trained and determines
    the block size, unless ``block_pairs`` sets it explicitly.
    """

    def __init__(
        self,
        ratings: DataFrame,
        n_factors: int = N_FACTORS,
        block_pairs: int | None = None,
    ):
        spark = ratings.sparkSession
        pairs = materialize(
            filter_finite_scores(ratings)
            .selectExpr(
                "bigint(uid) as uid", "bigint(mid) as mid", "double(score) as score"
            )
            .groupBy("uid", "mid")
            .agg(F.count("*").alias("n"), F.sum("score").alias("total"))
        )
        n_pairs = pairs.count()
        n_cores = spark.sparkContext.defaultParallelism
        if block_pairs is None:
            pairs_per_core = max(n_pairs / n_cores, _MIN_BLOCK_PAIRS)
            blocks_per_core = math.ceil(pairs_per_core * n_factors / _NUMBERS_PER_BLOCK)
            block_pairs = math.ceil(pairs_per_core / blocks_per_core)
        self._n_blocks = n_blocks = max(1, math.ceil(n_pairs / block_pairs))
        blocks_per_wave = max(
            _WAVE_BLOCKS_PER_CORE * n_cores, math.ceil(n_blocks / _MAX_WAVES)
        )
        self._n_waves = math.ceil(n_blocks / blocks_per_wave)
        self._wave = F.expr(f"int(block div {blocks_per_wave})")
        # Use at least two partitions: Spark would shuffle a single one again before grouping it.
        self._n_tasks = max(2, min(n_blocks, blocks_per_wave, get_task_count(spark)))
        pairs, self._split_sides = _assign_blocks(pairs, n_blocks, block_pairs)
        # Map each movie to the user blocks that need its vector.
        links = pairs.groupBy(F.col("mid").alias("id")).agg(
            F.collect_set("uid_block").alias("wanted_by")
        )
        bundles = _bundle_pairs(pairs, block_pairs).withColumn("wave", self._wave)
        self._pairs, self._movie_links = run_concurrently(
            spark,
            [
                partial(materialize, bundles, ["side", "wave"]),
                partial(materialize, links),
            ],
        )

    def fit(
        self,
        n_factors: int = N_FACTORS,
        reg: float = REG_PARAM,
        iterations: int = ITERATIONS,
        seed: int = SEED,
    ) -> Factors:
        """Train from a seeded initialisation, storing the vectors in single precision.

        Each movie is initialised with a constant first factor, which captures the baseline score,
        and noise that depends only on its id and the seed.
        """
        noise = f"xxhash64(id, factor, {seed}) / {2.0**63 * math.sqrt(n_factors)}d"
        features = (
            f"transform(sequence(1, {n_factors}), factor -> if(factor = 1, 1, {noise}))"
        )
        initial_vectors = self._movie_links.withColumn("features", F.expr(features))
        return self._alternate(initial_vectors, reg, iterations, "float32")

    def refine(
        self,
        movie_vectors: DataFrame,
        reg: float = REG_PARAM,
        iterations: int = ITERATIONS,
    ) -> Factors:
        """Train in double precision from given vectors, which must cover every rated movie."""
        return self._alternate(
            self._start_from(movie_vectors), reg, iterations, "float64"
        )

    def fit_users(self, movie_vectors: DataFrame, reg: float = REG_PARAM) -> DataFrame:
        """Solve for each user's vector, given fixed vectors for all the rated movies."""
        movies = _pack_features(self._start_from(movie_vectors), "float64")
        return _to_factors(self._refit("uid", movies, reg, "float64"), "uid", "float64")

    def fills_cluster(self) -> bool:
        """Return whether blocks outnumber cores, so that concurrent fits only add disk usage."""
        return self._n_blocks > self._pairs.sparkSession.sparkContext.defaultParallelism

    def largest_block(self) -> int:
        """Return the number of rated pairs in the largest block, which one task has to hold."""
        sizes = self._pairs.groupBy("side", "block").agg(
            F.sum(F.size("id")).alias("size")
        )
        return sizes.agg(F.max("size")).first()[0] or 0

    def _start_from(self, movie_vectors: DataFrame) -> DataFrame:
        return self._movie_links.join(
            movie_vectors.selectExpr("mid as id", "features"), "id"
        )

    def _alternate(
        self, start: DataFrame, reg: float, iterations: int, dtype: str
    ) -> Factors:
        if iterations < 1:
            raise ValueError("Training needs at least one iteration.")
        refit_users, refit_movies = (
            partial(self._refit, side, reg=reg, dtype=dtype) for side in ("uid", "mid")
        )
        steps = [
            materialize,
            refit_users,
            *[refit_movies, refit_users] * (iterations - 1),
        ]
        users = apply_materialized_steps(_pack_features(start, dtype), steps)
        movies = refit_movies(users)
        return Factors(
            _to_factors(users, "uid", dtype), _to_factors(movies, "mid", dtype)
        )

    def _fanned_out(self, vectors: DataFrame) -> DataFrame:
        """Distribute the replication of high-fan-out vectors across several tasks."""
        if self._n_blocks <= _COPIES_PER_TASK:
            return vectors
        chunk_starts = (
            f"explode(sequence(1, size(wanted_by), {_COPIES_PER_TASK})) as start"
        )
        return (
            vectors.selectExpr("id", "packed", "wanted_by", chunk_starts)
            .withColumn("wanted_by", F.slice("wanted_by", "start", _COPIES_PER_TASK))
            .repartition(self._n_tasks, "id", "start")
        )

    def _refit(
        self, side: str, fixed_vectors: DataFrame, reg: float, dtype: str
    ) -> DataFrame:
        """Refit one side with the other fixed; materialize (id, n_ratings, packed, wanted_by)."""
        if reg <= 0:
            raise ValueError("The regularisation must be positive.")
        solved = union_all(
            materialize(self._solve_wave(side, wave, fixed_vectors, reg, dtype))
            for wave in range(self._n_waves)
        )
        if side not in self._split_sides:
            return solved.drop("equations")
        split_vectors = materialize(
            _solve_split_ids(solved.where("size(equations) > 0"), dtype)
        )
        return (
            solved.where("size(equations) = 0")
            .drop("equations")
            .unionByName(split_vectors)
        )

    def _solve_wave(
        self, side: str, wave: int, fixed_vectors: DataFrame, reg: float, dtype: str
    ) -> DataFrame:
        pairs = self._pairs.where(f"side = '{side}' and wave = {wave}").drop(
            "side", "wave"
        )
        replicas = (
            self._fanned_out(fixed_vectors)
            .selectExpr("explode(wanted_by) as block", "id", "packed")
            .where(self._wave == wave)
        )
        pair_blocks, vector_blocks = (
            df.repartitionById(self._n_tasks, "block").groupBy("block")
            for df in (pairs, replicas)
        )
        return pair_blocks.cogroup(vector_blocks).applyInArrow(
            lambda block, vectors: solve_block(block, vectors, reg, dtype),
            "id bigint, n_ratings bigint, packed binary, wanted_by array<int>, "
            "equations array<double>",
        )


def fit_als(
    ratings: DataFrame,
    n_factors: int = N_FACTORS,
    reg: float = REG_PARAM,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> Factors:
    """Train one ALS model. The dot product of a user and a movie vector predicts the score."""
    with temporary(
        ratings.sparkSession, partial(TrainingSet, ratings, n_factors)
    ) as training_set:
        return training_set.fit(n_factors, reg, iterations, seed)


def warm_start(
    ratings: DataFrame,
    movie_vectors: DataFrame,
    reg: float = REG_PARAM,
    iterations: int = ITERATIONS,
) -> Factors:
    """Resume training from a previous model's movie vectors, using only those movies' ratings."""
    return _training_set_for_known_movies(ratings, movie_vectors).refine(
        movie_vectors, reg, iterations
    )


def fold_in_users(
    ratings: DataFrame, movie_vectors: DataFrame, reg: float = REG_PARAM
) -> DataFrame:
    """Compute vectors for the users in ``ratings`` without changing the model's movie vectors."""
    return _training_set_for_known_movies(ratings, movie_vectors).fit_users(
        movie_vectors, reg
    )


def _training_set_for_known_movies(
    ratings: DataFrame, movie_vectors: DataFrame
) -> TrainingSet:
    """Build a training set for these movies. Short vectors allow larger blocks, so fewer copies."""
    known_ratings = build_key_filter(movie_vectors.select("mid"))(ratings)
    n_factors = movie_vectors.agg(F.max(F.size("features"))).first()[0] or 0
    return TrainingSet(known_ratings, n_factors + _VALUES_PER_PAIR)


def _assign_blocks(
    pairs: DataFrame, n_blocks: int, block_pairs: int
) -> tuple[DataFrame, set[str]]:
    """Assign each pair a user block and a movie block, and return the sides that have split ids.

    An id with more than half a block of pairs is split over several consecutive blocks.
    """
    skewed_ids = materialize(
        pairs.selectExpr("stack(2, 'uid', uid, 'mid', mid) as (side, id)")
        .groupBy("side", "id")
        .count()
        .where(f"count > {block_pairs / 2}")
        .selectExpr("side", "id", f"ceil(4 * count / {block_pairs}) as slices")
    )
    split_sides = {row.side for row in skewed_ids.select("side").distinct().collect()}
    for side, other_side in _OPPOSITE_SIDE.items():
        if side in split_sides:
            slices = skewed_ids.where(F.col("side") == side).selectExpr(
                f"id as {side}", "slices"
            )
            pairs = lookup_join(pairs, slices, side, "left").fillna({"slices": 1})
        else:
            pairs = pairs.withColumn("slices", F.lit(1))
        block = (
            f"pmod(xxhash64({side}), {n_blocks}) + pmod(xxhash64({other_side}), slices)"
        )
        pairs = pairs.selectExpr(
            "*",
            f"int(({block}) % {n_blocks}) as {side}_block",
            f"slices > 1 as {side}_split",
        ).drop("slices")
    return pairs, split_sides


def _bundle_pairs(pairs: DataFrame, block_pairs: int) -> DataFrame:
    """Pack each side's pairs into arrays of about 1,000 per row, since every step reads them."""
    stack_args = ", ".join(
        f"'{side}', {side}_block, {side}, {other_side}, n, total, {side}_split, {other_side}_block"
        for side, other_side in _OPPOSITE_SIDE.items()
    )
    bundle = F.expr(
        f"pmod(xxhash64(id, partner), {math.ceil(block_pairs / _PAIRS_PER_BUNDLE)})"
    )
    return (
        pairs.selectExpr(
            f"stack(2, {stack_args}) as (side, block, {', '.join(PAIR_COLUMNS)})"
        )
        .withColumn("bundle", bundle)
        .repartition("side", "block", "bundle")
        .groupBy("side", "block", "bundle")
        .agg(F.collect_list(F.struct(*PAIR_COLUMNS)).alias("pairs"))
        .select("side", "block", *(f"pairs.{name}" for name in PAIR_COLUMNS))
    )


def _solve_split_ids(partial_equations: DataFrame, dtype: str) -> DataFrame:
    """Sum each split id's partial normal equations element-wise across blocks and solve them."""
    sums = (
        partial_equations.selectExpr("id", "posexplode(equations) as (place, number)")
        .groupBy("id", "place")
        .agg(F.expr("struct(place, sum(number) as number) as entry"))
    )
    parts = [
        sums.select("id", "entry"),
        partial_equations.select("id", "n_ratings"),
        partial_equations.selectExpr("id", "explode(wanted_by) as block").distinct(),
    ]

    @F.arrow_udf("binary")
    def solve(equations: pa.Array) -> pa.Array:
        return solve_equations(equations, dtype)

    return (
        union_all(parts)
        .groupBy("id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            solve(F.expr("sort_array(collect_list(entry)).number")).alias("packed"),
            F.collect_set("block").alias("wanted_by"),
        )
    )


def _pack_features(vectors: DataFrame, dtype: str) -> DataFrame:
    @F.arrow_udf("binary")
    def to_bytes(features: pa.Array) -> pa.Array:
        return pack_vectors(to_matrix(features, dtype))

    return vectors.withColumn("packed", to_bytes("features")).drop("features")


def _to_factors(vectors: DataFrame, side: str, dtype: str) -> DataFrame:
    @F.arrow_udf("array<float>" if dtype == "float32" else "array<double>")
    def from_bytes(packed: pa.Array) -> pa.Array:
        return from_matrix(unpack_vectors(packed, dtype))

    features = from_bytes("packed").alias("features")
    return vectors.select(F.col("id").alias(side), "n_ratings", features)
