"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import math
import re
from collections import Counter, defaultdict

import numpy as np

Vectors = dict[int, np.ndarray]


def filter_finite_ratings(ratings: list[tuple]) -> list[tuple]:
    """Return (uid, mid, score) for each row with a finite score."""
    return [row[:3] for row in ratings if row[2] is not None and math.isfinite(row[2])]


def rows_to_vectors(rows) -> Vectors:
    """Map each row's id (first column) to its feature vector (last column)."""
    return {row[0]: np.array(row[-1], dtype=float) for row in rows}


def solve_ridge(ratings: list[tuple], fixed_factors: Vectors, reg: float) -> Vectors:
    """Solve one ridge regression per entity from (entity_id, other_id, score) rows."""
    rows_by_entity = defaultdict(list)
    for entity_id, other_id, score in ratings:
        rows_by_entity[entity_id].append((fixed_factors[other_id], score))
    factors = {}
    for entity_id, rows in rows_by_entity.items():
        design, scores = map(np.array, zip(*rows))
        normal_matrix = design.T @ design + reg * len(rows) * np.eye(design.shape[1])
        factors[entity_id] = np.linalg.solve(normal_matrix, design.T @ scores)
    return factors


def run_als_iterations(
    ratings: list[tuple], movie_factors: Vectors, reg: float, iterations: int
):
    """Run ALS from the given initial movie factors and return the user and movie factors."""
    for _ in range(iterations):
        user_factors = solve_ridge(ratings, movie_factors, reg)
        movie_factors = solve_ridge(
            [(mid, uid, score) for uid, mid, score in ratings], user_factors, reg
        )
    return user_factors, movie_factors


def rmse(ratings: list[tuple], user_factors: Vectors, movie_factors: Vectors) -> float:
    return math.sqrt(
        np.mean(
            [
                (score - user_factors[u] @ movie_factors[m]) ** 2
                for u, m, score in ratings
            ]
        )
    )


def top_k_dot_products(
    queries: Vectors,
    items: Vectors,
    k: int | None,
    threshold: float,
    excluded_pairs=frozenset(),
) -> list[tuple]:
    """Score every pair and return the top k (query, item, score, rank) rows per query."""
    results = []
    for query, query_vector in queries.items():
        scores = {
            item: float(query_vector @ item_vector)
            for item, item_vector in items.items()
        }
        candidates = [
            i
            for i in scores
            if round(scores[i], 6) > threshold and (query, i) not in excluded_pairs
        ]
        candidates.sort(key=lambda item: (-round(scores[item], 6), item))
        results += [
            (query, item, scores[item], rank)
            for rank, item in enumerate(candidates[:k], 1)
        ]
    return results


def top_k_cosine_neighbours(
    vectors: Vectors, k: int | None, threshold: float
) -> list[tuple]:
    """Compare every pair and return the top k (mid, other_mid, cosine, rank) rows per movie."""
    unit_vectors = {mid: v / np.linalg.norm(v) for mid, v in vectors.items() if v.any()}
    return top_k_dot_products(
        unit_vectors, unit_vectors, k, threshold, {(mid, mid) for mid in unit_vectors}
    )


def murmur3(data: bytes, seed: int = 42) -> int:
    """Return the standard 32-bit MurmurHash3 as a signed integer."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 * (state >= 2**31)


def hashed_genre_neighbours(genres: dict[int, str | None]) -> list[tuple]:
    """Return all pairs with cosine similarity above 0.6, using TF-IDF over 50 hashed features."""
    term_freqs = {
        mid: Counter(
            murmur3(term.encode()) % 50
            for term in re.split(r"[|\s]", (text or "").lower(), flags=re.ASCII)
            if term
        )
        for mid, text in genres.items()
    }
    doc_freqs = Counter(bucket for buckets in term_freqs.values() for bucket in buckets)
    idf = np.array(
        [
            math.log((len(term_freqs) + 1) / (doc_freqs[bucket] + 1))
            for bucket in range(50)
        ]
    )
    vectors = {
        mid: idf * [tf[bucket] for bucket in range(50)]
        for mid, tf in term_freqs.items()
    }
    return top_k_cosine_neighbours(vectors, None, 0.6)


def hash_username(username: str) -> int:
    hash_code = 0
    for code_unit in np.frombuffer(username.encode("utf-16-le"), "<u2").tolist():
        hash_code = (hash_code * 31 + code_unit) % 2**32
    return hash_code - 2**32 * (hash_code >= 2**31)


def replay_account_requests(
    profiles: list[tuple], requests: list[tuple]
) -> tuple[list[tuple], dict]:
    """Apply sign-ups and genre preferences in order; return the profiles and sign-up outcomes."""
    profiles_by_username = {row[0]: list(row) for row in profiles}
    outcomes = {}
    for request_id, ts_ms, route, username, *_, text in sorted(
        requests, key=lambda r: (r[1], r[0])
    ):
        if route == "register":
            if username is None:
                outcomes[request_id] = "invalid"
            elif username in profiles_by_username:
                outcomes[request_id] = "name_taken"
            elif any(
                row[1] == hash_username(username)
                for row in profiles_by_username.values()
            ):
                outcomes[request_id] = "uid_taken"
            else:
                outcomes[request_id] = "accepted"
                profiles_by_username[username] = [
                    username,
                    hash_username(username),
                    True,
                    ts_ms,
                    [],
                ]
        elif route == "pref" and text is not None and username in profiles_by_username:
            genres = text.split(",")
            while genres and not genres[-1]:
                genres.pop()
            profiles_by_username[username][2] = False
            profiles_by_username[username][4] = (
                profiles_by_username[username][4] or []
            ) + genres
    return [tuple(row) for row in profiles_by_username.values()], outcomes
