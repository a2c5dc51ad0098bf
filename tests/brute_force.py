"""Simple, unoptimised reference implementations that do not use Spark."""

import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from earshot.functions.text import PROSE_COLUMNS
from tests.support import stored


def round_half_away_from_zero(values, decimals=6):
    return (
        np.sign(values) * np.floor(np.abs(values) * 10**decimals + 0.5) / 10**decimals
    )


def sigmoid(values):
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def words(text, separators=""):
    return re.findall(f"[^ \t\n\v\f\r{separators}]+", text or "")


def tokenize_track(track):
    return [token for column in PROSE_COLUMNS for token in words(track[column], ",")]


def count_tokens(data_dir):
    counts = Counter(
        token for track in stored(data_dir, "tracks") for token in tokenize_track(track)
    )
    return {
        token: n
        for token, n in sorted(counts.items(), key=lambda item: (-item[1], item[0]))
        if n >= 5
    }


def grouped(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                row[columns[0]]
                if len(columns) == 1
                else tuple(row[column] for column in columns)
            )
        ].append(row)
    return groups


def get_explicit_ratings(data_dir, table_name):
    rated_rows = sorted(
        (row for row in stored(data_dir, table_name) if row["rating"] is not None),
        key=lambda r: r["rating"],
    )
    return {(row["user_id"], row["song_id"]): row["rating"] for row in rated_rows}


def get_implicit_ratings(data_dir, table_name):
    return {
        (row["user_id"], row["song_id"]): 1.0 for row in stored(data_dir, table_name)
    }


def starter_factors(data_dir):
    rows_by_side = grouped(stored(data_dir, "starter_factors"), "side")
    return [
        {row["entity_id"]: np.array(row["factors"]) for row in rows_by_side[side]}
        for side in ("user", "song")
    ]


@cache
def known_vectors(data_dir):
    return {
        row["token"]: np.array(row["vec"])
        for row in stored(data_dir, "word_vectors")
        if any(row["vec"])
    }


def init_factors(pairs, rank):
    ids_by_side = [sorted({pair[side] for pair in pairs}) for side in (0, 1)]
    return [
        {
            entity_id: (31 * n + 17 * np.arange(rank) + 7) % 97 / 97
            for n, entity_id in enumerate(ids)
        }
        for ids in ids_by_side
    ]


def run_gradient_descent(
    ratings_by_pair, initial_factors, learning_rate, epochs, confidence_scale=None
):
    """Run gradient descent and return the user and song factors and the loss per epoch.

    With implicit feedback (``confidence_scale`` is set), the full user-song matrix is materialised.
    """
    id_to_index = [
        {entity_id: n for n, entity_id in enumerate(side)} for side in initial_factors
    ]
    user_factors, song_factors = (
        np.array(list(side.values())) for side in initial_factors
    )
    u, s = (
        np.array([id_to_index[side][pair[side]] for pair in ratings_by_pair])
        for side in (0, 1)
    )
    ratings = np.array(list(ratings_by_pair.values()))
    losses = []
    with np.errstate(all="ignore"):
        for _ in range(epochs):
            user_gradient, song_gradient = user_factors.copy(), song_factors.copy()
            if confidence_scale is None:
                errors = (user_factors[u] * song_factors[s]).sum(axis=1) - ratings
                np.add.at(user_gradient, u, errors[:, None] * song_factors[s])
                np.add.at(song_gradient, s, errors[:, None] * user_factors[u])
                squared_error = (errors**2).sum()
            else:
                errors = user_factors @ song_factors.T
                errors[u, s] -= 1
                weighted_errors = errors.copy()
                weighted_errors[u, s] *= 1 + confidence_scale * ratings
                user_gradient += weighted_errors @ song_factors
                song_gradient += weighted_errors.T @ user_factors
                squared_error = np.vdot(weighted_errors, errors)
            losses.append(
                (squared_error + (user_factors**2).sum() + (song_factors**2).sum()) / 2
            )
            user_factors[np.unique(u)] -= learning_rate * user_gradient[np.unique(u)]
            song_factors[np.unique(s)] -= learning_rate * song_gradient[np.unique(s)]
    return [
        dict(zip(initial_factors[0], user_factors)),
        dict(zip(initial_factors[1], song_factors)),
    ], losses


class DenseBoltzmannMachine:
    """Restricted Boltzmann machine trained on the dense user-song matrix."""

    def __init__(self, pairs, hidden_units=10, rate=0.0005, epochs=3):
        self.users, self.songs = (
            sorted({pair[side] for pair in pairs}) for side in (0, 1)
        )
        user_index, song_index = (
            {entity_id: n for n, entity_id in enumerate(ids)}
            for ids in (self.users, self.songs)
        )
        self.heard = np.zeros((len(user_index), len(song_index) + 1))
        self.heard[:, 0] = 1
        for user, song in pairs:
            self.heard[user_index[user], song_index[song] + 1] = 1
        j, k = np.indices((len(song_index) + 1, hidden_units + 1))
        self.weights = np.where(j * k == 0, 0, ((31 * j + 17 * k + 7) % 97 - 48) / 280)
        for epoch in range(epochs):
            hidden_probs, _, reconstruction = self.respond(epoch)
            gradient = self.heard.T @ hidden_probs - reconstruction.T @ sigmoid(
                reconstruction @ self.weights
            )
            self.weights = self.weights + rate * gradient / len(user_index)

    def respond(self, epoch):
        hidden_probs = sigmoid(self.heard @ self.weights)
        u, k = np.indices(hidden_probs.shape)
        hidden_states = (
            hidden_probs
            > (7919 * (u + 1) + 104729 * (hidden_probs.shape[1] * epoch + k))
            % 1000003
            / 1000003
        ) * 1
        reconstruction = sigmoid(hidden_states @ self.weights.T)
        reconstruction[:, 0] = 1
        return hidden_probs, hidden_states, reconstruction


class TitleScorer:
    """Score pairs of texts using the pairwise cosine similarities of all in-vocabulary words."""

    def __init__(self, vectors):
        matrix = np.array(list(vectors.values()))
        norms = np.sqrt((matrix**2).sum(axis=1))
        self.cosines = matrix @ matrix.T / np.outer(norms, norms)
        self.numbers = {token: n for n, token in enumerate(vectors)}

    def known(self, text):
        return [self.numbers[word] for word in words(text) if word in self.numbers]

    def greedy(self, source, candidate):
        unmatched, total = self.known(candidate), 0.0
        for word in self.known(source):
            if unmatched:
                best_match = max(unmatched, key=self.cosines[word].__getitem__)
                unmatched.remove(best_match)
                total += self.cosines[word][best_match]
        return float(round_half_away_from_zero(total))

    def points(self, source, candidate):
        shorter, longer = sorted([self.known(source), self.known(candidate)], key=len)
        return compute_max_matching_weight(
            [
                [
                    int(round_half_away_from_zero(100 * self.cosines[a][b], 0))
                    for b in shorter
                ]
                for a in longer
            ]
        )

    def match_list(self, source_id, titles_by_id, top_k=50):
        """Return the ``top_k`` best-scoring IDs, minus the source. Ties follow the order of ``titles_by_id``."""
        ranked_ids = sorted(
            titles_by_id,
            key=lambda candidate_id: -self.greedy(
                titles_by_id[source_id], titles_by_id[candidate_id]
            ),
        )
        return [
            candidate_id
            for candidate_id in ranked_ids[:top_k]
            if candidate_id != source_id
        ]


@cache
def title_scores(data_dir):
    return TitleScorer(known_vectors(data_dir))


def compute_max_matching_weight(weights):
    """Return the maximum weight of any partial bipartite matching by enumerating all column subsets."""
    totals = {frozenset(): 0}
    for row in weights:
        for used_columns, total in list(totals.items()):
            for column, weight in enumerate(row):
                if column not in used_columns:
                    totals[used_columns | {column}] = max(
                        totals.get(used_columns | {column}, -np.inf), total + weight
                    )
    return max(totals.values())


def sort_by_popularity(tracks):
    return sorted(
        tracks,
        key=lambda t: (t["play_count"] is None, -(t["play_count"] or 0), t["id"]),
    )


def embedding(text, vectors):
    vector_sum = sum(
        (vectors[word] for word in words(text, ",") if word in vectors), np.zeros(400)
    )
    return (
        vector_sum / np.linalg.norm(vector_sum)
        if vector_sum.any()
        else np.full(400, 0.05)
    )


def project_onto_pca_plane(points, training_points):
    mean = np.mean(training_points, axis=0)
    components = np.linalg.svd(training_points - mean, full_matrices=False).Vh[:2]
    return (np.array(points) - mean) @ np.array(
        [axis * np.sign(max(axis, key=abs)) for axis in components]
    ).T


def compute_mid_ranks(values):
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - (counts - 1) / 2)[inverse]


def compute_auc(rows, score_column):
    is_positive = np.array([row["label"] == 1 for row in rows])
    ranks = compute_mid_ranks([row[score_column] for row in rows])
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
