"""Brute-force reference implementations of the operators. Vectors are ``{id: array}``."""

import numpy as np

OTHER_ID_COLUMN = {"user_id": "movie_id", "movie_id": "user_id"}


def dot(left, right):
    total = 0.0
    for x, y in zip(left, right):
        total += float(x) * float(y)
    return total


def cosine(left, right):
    norm_product = np.linalg.norm(left) * np.linalg.norm(right)
    return dot(left, right) / norm_product if norm_product else 0.0


def top_k_lists(queries, candidates, k=10, excluded=frozenset(), decimals=None):
    """Return the top ``k`` as ``{query_id: [(candidate_id, score), ...]}``, skipping ``excluded`` query-candidate pairs."""

    def sort_key(entry):
        return -(entry[1] if decimals is None else round(entry[1], decimals)), entry[0]

    return {
        query_id: sorted(
            (
                (candidate_id, dot(query, candidate))
                for candidate_id, candidate in candidates.items()
                if (query_id, candidate_id) not in excluded
            ),
            key=sort_key,
        )[:k]
        for query_id, query in queries.items()
    }


def solve_ridge_vectors(ratings, id_col, fixed_vectors, reg=0.1):
    """Fit a vector for each id in ``id_col`` by ridge regression of its ratings on ``fixed_vectors``."""
    vectors = {}
    for entity_id, group in ratings[
        ratings[OTHER_ID_COLUMN[id_col]].isin(list(fixed_vectors))
    ].groupby(id_col):
        matrix = np.array(
            [fixed_vectors[fixed_id] for fixed_id in group[OTHER_ID_COLUMN[id_col]]]
        )
        penalty = reg * len(group) * np.eye(matrix.shape[1])
        vectors[entity_id] = np.linalg.solve(
            matrix.T @ matrix + penalty, matrix.T @ group.rating.to_numpy()
        )
    return vectors


def run_als(ratings, rank, reg, iterations, initial_users=None):
    """Yield the user and movie vectors after each ALS iteration."""
    initial_users = initial_users or {}
    users = {
        user: initial_users.get(user, np.cos(np.arange(1, rank + 1) * (user % 1009)))
        for user in set(ratings.user_id)
    }
    for _ in range(iterations):
        movies = solve_ridge_vectors(ratings, "movie_id", users, reg)
        users = solve_ridge_vectors(ratings, "user_id", movies, reg)
        yield users, movies


def predict_pairs(pairs, users, movies):
    return np.array(
        [
            users[u] @ movies[m] if u in users and m in movies else np.nan
            for u, m in zip(pairs.user_id, pairs.movie_id)
        ]
    )


def rmse(actual, predicted):
    return float(
        np.sqrt(
            np.mean((np.asarray(actual, float) - np.asarray(predicted, float)) ** 2)
        )
    )


def connected_components(pairs):
    """Map each ``(side, id)`` node to its component's ``(min user id, user count, movie count)``."""
    components = {}
    for user, movie in pairs:
        left, right = (
            components.setdefault(node, {node})
            for node in (("user", user), ("movie", movie))
        )
        if left is not right:
            smaller, larger = sorted((left, right), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    stats_by_node = {}
    for component in {
        id(component): component for component in components.values()
    }.values():
        users = [node_id for side, node_id in component if side == "user"]
        stats_by_node.update(
            dict.fromkeys(
                component, (min(users), len(users), len(component) - len(users))
            )
        )
    return stats_by_node


def k_core(ratings, min_degree):
    """Return the k-core of the rating graph as sorted ``(side, id, degree)`` rows."""
    edges = ratings[["user_id", "movie_id"]].drop_duplicates()
    while True:
        degrees = [
            edges.groupby(id_col)[id_col].transform("size")
            for id_col in OTHER_ID_COLUMN
        ]
        remaining_edges = edges[(degrees[0] >= min_degree) & (degrees[1] >= min_degree)]
        if len(remaining_edges) == len(edges):
            sides = ("user", "movie")
            return sorted(
                (side, *entry)
                for side in sides
                for entry in edges[f"{side}_id"].value_counts().items()
            )
        edges = remaining_edges
