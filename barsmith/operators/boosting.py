"""Gradient-boosted regression trees for one series' design matrix.

Squared-error boosting from a base score, depth-limited trees grown level by
level on quantile histograms (255 bins per feature), L2-regularised leaf
weights, and early stopping on held-out rows: training stops once the held-out
mean squared error has not improved for ``patience`` rounds, and the model
keeps the trees up to its best round.

The learner runs inside ``applyInPandas`` on one series (or one series and
fold) at a time; Spark spreads series across tasks.  A fitted model is a small
set of arrays (split feature, threshold and leaf value per tree), stored as
rows of a DataFrame and applied to raw feature vectors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

MAX_BINS = 255


@dataclass
class BoostedTrees:
    base_score: float
    learning_rate: float
    depth: int
    # one entry per tree: split features and thresholds of the 2^depth - 1 inner
    # nodes (level order) and the 2^depth leaf values
    features: list = field(default_factory=list)
    thresholds: list = field(default_factory=list)
    leaves: list = field(default_factory=list)
    best_round: int = 0
    history: list = field(default_factory=list)

    def predict(self, X: np.ndarray, rounds: int | None = None) -> np.ndarray:
        """Predictions for the rows of ``X`` (or one feature vector).

        All trees are walked together: per depth level one gather of split
        features and thresholds across (rows, trees), so a recursive rollout
        pays a few array operations per step rather than a loop over trees.
        """
        X = np.asarray(X, dtype=float)
        if X.ndim == 1:
            X = X[None, :]
        n_trees = len(self.leaves) if rounds is None else min(rounds, len(self.leaves))
        out = np.full(X.shape[0], self.base_score, dtype=float)
        if n_trees == 0:
            return out
        feats, thr, leaves = self._stacked(n_trees)            # (trees, nodes) and (trees, leaves)
        tree = np.arange(n_trees)[None, :]
        rows = np.arange(X.shape[0])[:, None]
        node = np.zeros((X.shape[0], n_trees), dtype=np.int64)
        for _ in range(self.depth):
            f = feats[tree, node]
            go_right = (X[rows, np.maximum(f, 0)] >= thr[tree, node]) & (f >= 0)
            node = 2 * node + 1 + go_right
        return out + self.learning_rate * leaves[tree, node - (2 ** self.depth - 1)].sum(axis=1)

    def _stacked(self, n_trees: int):
        cache = getattr(self, "_cache", None)
        if cache is None or cache[0] != (n_trees, len(self.leaves)):
            cache = ((n_trees, len(self.leaves)), np.stack(self.features[:n_trees]),
                     np.stack(self.thresholds[:n_trees]), np.stack(self.leaves[:n_trees]))
            self._cache = cache
        return cache[1], cache[2], cache[3]

    def to_record(self) -> dict:
        return {"base_score": self.base_score, "learning_rate": self.learning_rate, "depth": self.depth,
                "tree_features": [list(map(int, f)) for f in self.features],
                "tree_thresholds": [list(map(float, t)) for t in self.thresholds],
                "tree_leaves": [list(map(float, v)) for v in self.leaves], "best_round": self.best_round}

    @classmethod
    def from_record(cls, rec) -> "BoostedTrees":
        return cls(float(rec["base_score"]), float(rec["learning_rate"]), int(rec["depth"]),
                   [np.asarray(f, dtype=np.int64) for f in rec["tree_features"]],
                   [np.asarray(t, dtype=float) for t in rec["tree_thresholds"]],
                   [np.asarray(v, dtype=float) for v in rec["tree_leaves"]], int(rec["best_round"]))


def _bin_edges(X: np.ndarray) -> list[np.ndarray]:
    """Distinct values of the 254 inner 255-quantiles of each column (``numpy.quantile``'s linear rule)."""
    ordered = np.sort(np.ascontiguousarray(X.T), axis=1)
    place = np.linspace(0, 1, MAX_BINS + 1)[1:-1] * (X.shape[0] - 1)
    below = np.floor(place).astype(np.int64)
    part = place - below
    low, high = ordered[:, below], ordered[:, np.minimum(below + 1, X.shape[0] - 1)]
    cuts = np.where(part < 0.5, low + (high - low) * part, high - (high - low) * (1 - part))
    return [np.unique(c) for c in cuts]


def _bins(edges: np.ndarray, column: np.ndarray) -> np.ndarray:
    """How many edges lie at or below each value."""
    if len(edges) < 32:
        return np.searchsorted(edges, column, side="right")
    order = np.argsort(column)
    ends = np.searchsorted(column[order], edges, side="left")
    out = np.empty(len(column), dtype=np.int64)
    out[order] = np.repeat(np.arange(len(edges) + 1), np.diff(ends, prepend=0, append=len(column)))
    return out


class _Histograms:
    """Row counts and gradient sums to the left of every possible split, for any subset of the training rows.

    The sums of a union of row sets are the sums of its parts, so those of a
    node's larger child, and of all rows once their gradients have changed,
    follow from the small children alone.

    Neighbouring columns with few distinct values (calendar fields) are counted
    together, once for each combination that occurs; the sums of each column
    then follow from those of the combinations.

    Counts and sums are kept in single precision, which holds counts exactly,
    with gradients in units of their mean size.
    """

    TOGETHER = 128        # combinations that one shared column may have
    BLOCK = 16            # each column's bins fill whole blocks, so that running sums are one small matrix product

    def __init__(self, X: np.ndarray, X_stop: np.ndarray):
        self.edges = _bin_edges(X)
        self.n, n_feat = X.shape
        blocks = np.array([len(e) // self.BLOCK + 1 for e in self.edges])    # a column has one bin more than edges
        self.ends = np.cumsum(blocks) * self.BLOCK
        self.width = int(self.ends[-1])
        self.first = np.concatenate([[0], self.ends[:-1]])
        self.column_block = np.repeat(self.first // self.BLOCK, blocks)      # first block of each block's column
        self.real = np.float32 if self.n < 2 ** 24 else np.float64           # exact for every row count
        self.upto = np.triu(np.ones((self.BLOCK, self.BLOCK), dtype=self.real))
        # bins of training and stopping rows, column by column, to send rows down a tree
        self.bins = np.empty((n_feat, self.n + len(X_stop)), dtype=np.uint8)
        shared, sizes = [], []                                     # codes of the combinations, and how many there are
        source, target = [], []                                    # which combinations make up which bins
        members: list[int] = []
        for f, (e, column) in enumerate(zip(self.edges, np.vstack([X, X_stop]).T.copy())):
            found = _bins(e, column)
            self.bins[f] = found
            found, size = found[:self.n], len(e) + 1
            if members and size * sizes[-1] <= 16 * self.TOGETHER:
                both = shared[-1] * size + found
                occurs = np.bincount(both, minlength=size * sizes[-1]) > 0
                if (together := int(occurs.sum())) <= self.TOGETHER:
                    shared[-1], sizes[-1] = (np.cumsum(occurs) - 1)[both], together
                    members.append(f)
                    continue
            self._place(members, shared, sizes, source, target)
            shared.append(found)
            sizes.append(size)
            members = [f]
        self._place(members, shared, sizes, source, target)
        self.n_shared = len(sizes)
        apart = self.n_shared == n_feat
        starts = self.first if apart else np.concatenate([[0], np.cumsum(sizes)[:-1]])
        self.n_codes = self.width if apart else int(sum(sizes))
        self.codes = np.stack([c + s for c, s in zip(shared, starts)], axis=1)
        self.source = None if apart else np.concatenate([c + s for c, s in zip(source, starts)])
        self.target = np.concatenate(target)
        self.scratch = np.empty((3, self.width), dtype=self.real)

    def _place(self, members, shared, sizes, source, target) -> None:
        """Note for each combination of the finished shared column which bin of each member it belongs to."""
        if members:
            row = np.zeros(sizes[-1], dtype=np.int64)
            row[shared[-1]] = np.arange(self.n)                    # any row that has the combination
            source.append(np.tile(np.arange(sizes[-1]), len(members)))
            target.append((self.bins[members][:, row] + self.first[members][:, None]).ravel())

    def _left(self, sums: np.ndarray) -> np.ndarray:
        """Running sums within each column.  Those from its last bin on cover all rows, which is no split."""
        if self.source is not None:
            sums = np.bincount(self.target, weights=sums[self.source], minlength=self.width)
        out = sums.astype(self.real).reshape(-1, self.BLOCK) @ self.upto
        before = np.cumsum(out[:, -1], dtype=float) - out[:, -1]
        before -= before[self.column_block]
        out += before.astype(self.real)[:, None]
        return out.ravel()

    def _binned(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.codes.take(rows, axis=0).ravel(), weights=np.repeat(weights, self.n_shared), minlength=self.n_codes)

    def sums(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return self._left(self._binned(rows, weights))

    def joined(self, grad: np.ndarray) -> tuple[np.ndarray, float]:
        """Weights whose sums hold both a row count and a gradient sum, for :meth:`counts_and_sums`.

        A row counts as a power of two so large that all gradients together
        stay below half of it.  Gradients are rounded so that a double holds
        every such sum exactly; with two years of hourly rows that is to less
        than a millionth of their mean size.
        """
        one = 2.0 ** (self.n.bit_length() + 2)
        finest = 2.0 ** (52 - 2 * (self.n.bit_length() + 1))
        return np.rint(grad * finest) / finest + one, one

    def counts_and_sums(self, rows: np.ndarray, joined: tuple[np.ndarray, float]) -> tuple[np.ndarray, np.ndarray]:
        weights, one = joined
        both = self._binned(rows, weights[rows])
        counts = np.rint(both * (1 / one))
        both -= counts * one
        return self._left(counts), self._left(both)

    def best_split(self, counts: np.ndarray, sums: np.ndarray, n: int, total: float, reg_lambda: float, min_child_weight: float) -> int:
        """Place of the split with the highest gain, or -1 where no split gains anything.

        With p = count + lambda on the left and P = n + 2 lambda, the gain is
        P (sum - total p / P)^2 / (p (P - p)) and a term that all splits share.
        """
        if n < 2 * min_child_weight:
            return -1
        whole = n + 2 * reg_lambda
        p, rest, gain = self.scratch
        np.add(counts, reg_lambda, out=p)
        np.multiply(p, -total / whole, out=gain)
        gain += sums
        gain *= gain
        np.subtract(whole, p, out=rest)
        rest *= p
        gain /= rest
        best = int(np.argmax(gain))
        if not min_child_weight <= counts[best] <= n - min_child_weight:
            gain[(counts < min_child_weight) | (counts > n - min_child_weight)] = -np.inf
            best = int(np.argmax(gain))
        return best if gain[best] * whole + total ** 2 / whole - total ** 2 / (n + reg_lambda) > 1e-12 else -1


def _grow_tree(hist: _Histograms, counts: np.ndarray, sums: np.ndarray, grad: np.ndarray, depth: int, learning_rate: float,
               reg_lambda: float, min_child_weight: float):
    """One tree: (features, thresholds, leaves); ``grad`` and ``sums`` are moved on to the gradients after it.

    Row sets hold training rows first, then stopping rows, which only follow the splits.
    """
    n_inner = 2 ** depth - 1
    feats, thr = np.full(n_inner, -1, dtype=np.int64), np.full(n_inner, np.inf)
    unit = float(np.abs(grad[:hist.n]).mean()) or 1.0
    scaled = grad[:hist.n] / unit
    joined = hist.joined(scaled)
    nodes = {0: (np.arange(len(grad)), hist.n, float(scaled.sum()), counts, (sums / unit).astype(hist.real))}
    leaf = np.empty(len(grad), dtype=np.int64)       # of each row
    larger, moved = [], []       # of each pair of leaves: all counts with the larger leaf, and the rows of the smaller one
    for node in range(n_inner):
        if node not in nodes:
            continue
        rows, n, total, c, s = nodes.pop(node)
        best = hist.best_split(c, s, n, total, reg_lambda, min_child_weight)
        left, right = 2 * node + 1, 2 * node + 2
        if best < 0:
            while left < n_inner:
                left = 2 * left + 1
            leaf[rows] = left - n_inner
            larger.append((c, left - n_inner))
            continue
        f = int(np.searchsorted(hist.ends, best, side="right"))
        feats[node], thr[node] = f, hist.edges[f][best - hist.first[f]]
        goes_right = hist.bins[f].take(rows) > best - hist.first[f]
        n_left, total_left = int(round(c[best])), float(s[best])
        right_is_small = n_left > n - n_left
        n_small = min(n_left, n - n_left)
        in_small = goes_right if right_is_small else ~goes_right
        if left >= n_inner:
            leaf[rows] = np.where(goes_right, right - n_inner, left - n_inner)
            larger.append((c, (left if right_is_small else right) - n_inner))
            moved.append(rows[:n][in_small[:n]])
        else:
            few = rows[in_small]
            c_few, s_few = hist.counts_and_sums(few[:n_small], joined)
            total_few = total - total_left if right_is_small else total_left
            small, big = (right, left) if right_is_small else (left, right)
            own = node > 0                                 # the sums of all rows are still needed
            nodes[small] = (few, n_small, total_few, c_few, s_few)
            nodes[big] = (rows[~in_small], n - n_small, total - total_few,
                          np.subtract(c, c_few, out=c if own else None), np.subtract(s, s_few, out=s if own else None))
    trained = leaf[:hist.n]
    size = np.bincount(trained, minlength=n_inner + 1)
    leaves = -np.bincount(trained, weights=grad[:hist.n], minlength=n_inner + 1) / (np.maximum(size, 1) + reg_lambda)
    change = np.zeros_like(counts)
    for c, big in larger:
        change += np.multiply(c, float(leaves[big] / unit), out=hist.scratch[0])
    if moved:
        moved = np.concatenate(moved)
        # the other leaf of a pair differs in the last bit of its number
        change += hist.sums(moved, (leaves[leaf[moved]] - leaves[leaf[moved] ^ 1]) / unit)
    sums += change * (learning_rate * unit)
    grad += learning_rate * leaves[leaf]
    return feats, thr, leaves


def fit_boosted(X: np.ndarray, y: np.ndarray, X_stop: np.ndarray | None = None, y_stop: np.ndarray | None = None,
                depth: int = 3, learning_rate: float = 0.05, rounds: int = 100, patience: int = 10,
                base_score: float = 0.5, reg_lambda: float = 1.0, min_child_weight: float = 1.0) -> BoostedTrees:
    """Fit squared-error boosted trees; stop early on (X_stop, y_stop) when given."""
    X = np.asarray(X, dtype=float)
    y = np.asarray(y, dtype=float)
    model = BoostedTrees(base_score, learning_rate, depth)
    if len(y) == 0:
        return model
    has_stop = X_stop is not None and len(y_stop) > 0
    hist = _Histograms(X, np.asarray(X_stop, dtype=float) if has_stop else X[:0])
    grad = base_score - (np.concatenate([y, y_stop]) if has_stop else y)
    every = np.arange(len(y))
    counts, sums = hist.sums(every, np.ones(len(y))), hist.sums(every, grad[:len(y)]).astype(float)
    best, best_round = np.inf, 0
    for r in range(1, rounds + 1):
        feats, thr, leaves = _grow_tree(hist, counts, sums, grad, depth, learning_rate, reg_lambda, min_child_weight)
        model.features.append(feats)
        model.thresholds.append(thr)
        model.leaves.append(leaves)
        if has_stop:
            score = float(np.mean(grad[len(y):] ** 2))
            model.history.append(score)
            if score < best:
                best, best_round = score, r
            elif r - best_round >= patience:
                break
        else:
            best_round = r
    keep = max(best_round, 1)
    model.features, model.thresholds, model.leaves = model.features[:keep], model.thresholds[:keep], model.leaves[:keep]
    model.best_round = keep
    return model
