"""A flat neighbour graph over the vectors of one region, built from overlapping clusters and searched greedily.

The vectors are dealt to small overlapping clusters.  Within a cluster each vector gets the
neighbours that robust pruning leaves: going from the nearest outwards, one is skipped if a
neighbour already chosen is much closer to it.  The lists of a vector from all its clusters
are united and hold in both directions, else some of a group of near-copies could not be
reached.  A search starts at the medoids of the clusters and at the vector itself and always
goes on from the best vectors not yet visited; once it meets vectors within the wanted range, it widens until all
of these have been visited.
"""

from __future__ import annotations

import numpy as np

#: Vectors of a cluster, clusters each vector lies in, and neighbours kept from each of them.
CLUSTER, OVERLAP, DEGREE = 512, 2, 12
#: A neighbour is skipped if one that was chosen is nearer to it by this factor.
SLACK = 1.2
#: Best vectors that a search keeps, how many it visits at once, and searches run side by side.
BEAM, STEP, SIDE_BY_SIDE = 24, 4, 256


def clusters(vectors: np.ndarray, size: int = CLUSTER, overlap: int = OVERLAP) -> list[np.ndarray]:
    """Overlapping clusters of unit vectors: each lies in those of its ``overlap`` most similar centres."""
    count = -(-len(vectors) // size)
    centres = vectors[np.linspace(0, len(vectors) - 1, count).astype(int)]
    for _ in range(3):
        home = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centres)
    near = np.argsort(-(vectors @ centres.T), axis=1)[:, :overlap]
    found = [np.flatnonzero((near == c).any(axis=1)) for c in range(count)]
    return [own for own in found if len(own)]


def pruned(vectors: np.ndarray, degree: int = DEGREE, slack: float = SLACK, pool: int = 4 * DEGREE) -> np.ndarray:
    """Neighbours of each vector after robust pruning among its ``pool`` nearest; unused places hold the vector itself."""
    n = len(vectors)
    alike = vectors @ vectors.T
    np.fill_diagonal(alike, -np.inf)
    pool = min(pool, n - 1)
    if pool < 1:
        return np.zeros((n, 1), np.int64)
    near = np.argpartition(-alike, pool - 1, axis=1)[:, :pool]
    own = np.take_along_axis(alike, near, axis=1)
    order = np.argsort(-own, axis=1)
    near, own = np.take_along_axis(near, order, axis=1), np.take_along_axis(own, order, axis=1)
    away = 2 - 2 * own  # squared distance to the vector itself
    left, row = np.ones(near.shape, bool), np.arange(n)
    out = np.repeat(row[:, None], degree, axis=1)
    for place in range(min(degree, pool)):
        first = np.argmax(left, axis=1)
        some = left[row, first]
        chosen = np.where(some, near[row, first], row)
        out[:, place] = chosen
        between = 2 - 2 * alike[chosen[:, None], near]
        left &= (slack * slack * between > away) & (near != chosen[:, None]) & some[:, None]
    return out


class FlatGraph:
    """Vectors with their united neighbour lists."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        own = clusters(vectors)
        lists, self.medoids = [], np.zeros(len(own), np.int64)
        for k, members in enumerate(own):
            near = pruned(vectors[members])
            lists.append((np.repeat(members, near.shape[1]), members[near].ravel()))
            self.medoids[k] = members[np.argmax(vectors[members] @ vectors[members].sum(axis=0))]
        self.medoids = np.unique(self.medoids)
        a, b = (np.concatenate(x) for x in zip(*lists, strict=True))
        links = np.unique(np.concatenate([a * len(vectors) + b, b * len(vectors) + a])[np.concatenate([a != b, a != b])])
        a, self.neighbours = np.divmod(links, len(vectors))
        self.first = np.searchsorted(a, np.arange(len(vectors) + 1))

    def _next_to(self, query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours of each node, with the query that visits it."""
        counts = self.first[node + 1] - self.first[node]
        place = np.arange(counts.sum()) + np.repeat(self.first[node] - np.cumsum(counts) + counts, counts)
        return np.repeat(query, counts), self.neighbours[place]

    def within(self, start: int, stop: int, least: float) -> np.ndarray:
        """For the vectors ``start`` to ``stop`` a mask of those found with a similarity of at least ``least``."""
        own, row = self.vectors[start:stop], np.arange(stop - start)
        seen = np.zeros((len(own), len(self.vectors)), bool)
        found = seen.copy()
        owed = seen.copy()  # found and not yet visited

        def met(query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Of pairs not seen before (query, node, similarity), once each."""
            fresh = np.flatnonzero(~seen[query, node])
            query, node = np.divmod(np.unique(query[fresh] * len(self.vectors) + node[fresh]), len(self.vectors))
            seen[query, node] = True
            alike = np.einsum("ij,ij->i", own[query], self.vectors[node])
            near = alike >= least
            found[query[near], node[near]] = owed[query[near], node[near]] = True
            return query, node, alike

        beam, score = np.zeros((len(own), 0), np.int64), np.zeros((len(own), 0), self.vectors.dtype)
        unvisited = np.zeros(beam.shape, bool)
        entries = np.hstack([np.tile(self.medoids, (len(own), 1)), row[:, None] + start])
        query, node, alike = met(np.repeat(row, entries.shape[1]), entries.ravel())
        while len(query):
            counts = np.bincount(query, minlength=len(own))
            place = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
            new, new_score = np.zeros((len(own), counts.max()), np.int64), np.full((len(own), counts.max()), -np.inf, score.dtype)
            new[query, place], new_score[query, place] = node, alike
            beam, score = np.hstack([beam, new]), np.hstack([score, new_score])
            unvisited = np.hstack([unvisited, new_score > -np.inf])
            if beam.shape[1] > BEAM:
                best = np.argpartition(-score, BEAM - 1, axis=1)[:, :BEAM]
                beam, score, unvisited = (np.take_along_axis(x, best, axis=1) for x in (beam, score, unvisited))
            ahead = np.where(unvisited, score, -np.inf)
            top = np.argsort(-ahead, axis=1)[:, :STEP]
            query, place = np.nonzero(np.take_along_axis(ahead, top, axis=1) > -np.inf)
            place = top[query, place]
            unvisited[query, place] = False
            node = beam[query, place]
            owed[query, node] = False
            if not len(query):  # all beams have settled; what lies in range beyond them is visited too
                query, node = np.nonzero(owed)
                owed[query, node] = False
            query, node, alike = met(*self._next_to(query, node))
            if not len(query) and (unvisited.any() or owed.any()):
                query, node, alike = row[:1], beam[:1, 0], np.full(1, -np.inf, score.dtype)  # go on with what is left
        found[row, row + start] = False
        return found
