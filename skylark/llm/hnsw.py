"""A hierarchical navigable small-world graph in flat arrays, built and searched many vectors at a time."""

from __future__ import annotations

import numpy as np

#: Neighbours per vector, doubled in the lowest layer, and each layer's size against the next.
DEGREE, LAYER_RATIO = 16, 16
#: Best candidates kept while a vector is inserted or searched for.
BUILD_WIDTH, SEARCH_WIDTH = 48, 200
BATCH = 512


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of each row, best first."""
    if scores.shape[1] > k:
        best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        scores, ids = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


class SmallWorldGraph:
    """Vectors of equal length, searchable by inner product.

    Vectors lie in random order, and each layer holds the first so many of
    them, so a layer is one array of neighbour numbers (-1: none). A search
    starts from the best of the top layer and widens layer by layer.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        n = len(vectors)
        self.order = np.random.default_rng(seed).permutation(n)
        self.vectors = vectors[self.order].astype(np.float32)
        norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        # One more coordinate gives all vectors the same length, so that near neighbours have large inner products.
        self.levelled = np.concatenate([self.vectors, np.sqrt(np.maximum(norms.max(initial=0) - norms, 0))[:, None]], axis=1)
        sizes = [n]
        while sizes[-1] > 8 * LAYER_RATIO:
            sizes.append(sizes[-1] // LAYER_RATIO)
        self.top = sizes.pop() if len(sizes) > 1 else min(n, 8 * LAYER_RATIO)
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            links = np.full((size, DEGREE * (2 if size == n else 1)), -1, np.int32)
            self.layers.append(links)
            self._insert(links, 0, min(self.top, size))
            at = min(self.top, size)
            while at < size:
                to = min(size, at + min(at, BATCH))
                self._insert(links, at, to)
                at = to

    def _insert(self, links: np.ndarray, low: int, high: int) -> None:
        """Link vectors low..high with those before them and with each other."""
        new = self.levelled[low:high]
        own = new @ new.T
        np.fill_diagonal(own, -np.inf)
        scores, ids = _top(own, np.broadcast_to(np.arange(low, high), own.shape), min(BUILD_WIDTH, high - low))
        if low:
            entry, entry_ids = self._entries(new, low)
            found, found_ids = self._widen(new, self.levelled, links, low, entry, entry_ids, BUILD_WIDTH)
            scores, ids = _top(np.concatenate([scores, found], axis=1), np.concatenate([ids, found_ids], axis=1), BUILD_WIDTH)
        chosen = self._spread_out(scores, ids, links.shape[1] // 2)
        links[low:high, : chosen.shape[1]] = chosen
        # Link back; a vector with too many neighbours keeps the nearest.
        source = np.repeat(np.arange(low, high), chosen.shape[1])
        target = chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("ij,ij->i", self.levelled[source], self.levelled[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        unique, start, count = np.unique(target, return_index=True, return_counts=True)
        width = links.shape[1]
        place = np.arange(len(target)) - np.repeat(start, count)
        back = np.full((len(unique), width), -1, np.int64)
        fits = place < width
        back[np.repeat(np.arange(len(unique)), count)[fits], place[fits]] = source[fits]
        ids = np.concatenate([links[unique], back], axis=1)
        ids = np.sort(ids, axis=1)[:, ::-1]
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        for k in range(0, len(unique), BATCH):
            part = ids[k : k + BATCH]
            scores = (self.levelled[part] @ self.levelled[unique[k : k + BATCH], :, None])[:, :, 0]
            scores[part < 0] = -np.inf
            links[unique[k : k + BATCH]] = _top(scores, part, width)[1]

    def _spread_out(self, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
        """Up to k neighbours of each row, passing over those nearer to a chosen one while others are left."""
        vectors = self.levelled[ids]
        among = vectors @ vectors.transpose(0, 2, 1)
        kept = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            hidden = (kept & (among[:, :, j] > scores[:, j, None])).any(axis=1)
            kept[:, j] = ~hidden & np.isfinite(scores[:, j])
        rank = np.where(kept, 0, 1) + np.where(np.isfinite(scores), 0, 2)
        order = np.argsort(rank, axis=1, kind="stable")[:, :k]
        return np.where(np.isfinite(np.take_along_axis(scores, order, 1)), np.take_along_axis(ids, order, 1), -1)

    def _entries(self, queries: np.ndarray, within: int) -> tuple[np.ndarray, np.ndarray]:
        first = min(self.top, within)
        scores = queries @ (self.levelled if queries.shape[1] > self.vectors.shape[1] else self.vectors)[:first].T
        return _top(scores, np.broadcast_to(np.arange(first), scores.shape), min(8, first))

    def _widen(self, queries, vectors, links, n, scores, ids, width):
        """Follow links from the given candidates until the best `width` of each query are all explored."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), n + 1), bool)
        seen[rows, ids] = True
        pad = width - scores.shape[1]
        if pad > 0:
            scores = np.pad(scores, ((0, 0), (0, pad)), constant_values=-np.inf)
            ids = np.pad(ids, ((0, 0), (0, pad)), constant_values=-1)
        done = ~np.isfinite(scores)
        live = np.arange(len(queries))
        while len(live):
            step = np.argsort(done[live], axis=1, kind="stable")[:, :4]  # the best unexplored ones
            fresh = ~np.take_along_axis(done[live], step, 1)
            sources = np.where(fresh, np.take_along_axis(ids[live], step, 1), -1)
            done[live[:, None], step] = True
            near = np.where(sources[:, :, None] >= 0, links[sources], -1).reshape(len(live), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[(near >= n) | seen[live[:, None], near]] = -1
            seen[live[:, None], near] = True
            seen[:, n] = False
            gained = (vectors[near] @ queries[live, :, None])[:, :, 0]
            gained[near < 0] = -np.inf
            all_scores = np.concatenate([scores[live], gained], axis=1)
            order = np.argsort(-all_scores, axis=1, kind="stable")[:, :width]
            scores[live] = np.take_along_axis(all_scores, order, 1)
            ids[live] = np.take_along_axis(np.concatenate([ids[live], near], axis=1), order, 1)
            done[live] = np.take_along_axis(np.concatenate([done[live], near < 0], axis=1), order, 1)
            live = live[~done[live].all(axis=1)]
        return scores, ids

    def search(self, queries: np.ndarray, k: int, width: int = SEARCH_WIDTH) -> np.ndarray:
        """Numbers of about the k vectors with the largest inner products, best first (-1: none)."""
        out = []
        for at in range(0, len(queries), BATCH):
            part = queries[at : at + BATCH].astype(np.float32)
            scores, ids = self._entries(part, len(self.vectors))
            for links in self.layers:
                scores, ids = self._widen(part, self.vectors, links, len(links), scores, ids, max(k, width) if links is self.layers[-1] else 8)
            out.append(np.where(ids[:, :k] >= 0, self.order[ids[:, :k]], -1))
        return np.concatenate(out) if out else np.zeros((0, k), np.int64)
