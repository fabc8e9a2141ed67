"""ARIMA(1,1,1) by exact Gaussian maximum likelihood on a gappy regular grid, and
ARMA(2,2) rolling-origin refits by Hannan-Rissanen regression.

The ARIMA(1,1,1) model without constant, (1 - phi B)(1 - B) y_t = (1 + theta B) e_t,
is written in state-space form on levels with state [y_t, w_t, theta e_t]
(w = y_t - y_{t-1}):

    y_t = y_{t-1} + w_t,   w_t = phi w_{t-1} + e_t + theta e_{t-1}

Holes in the grid are missing observations: the filter predicts through them
without an update.  The first observation has a diffuse level, so it pins the
level and adds no likelihood term; the ARMA part starts from its stationary
covariance.  The variance is concentrated out, leaving a two-parameter
likelihood that is maximised by evaluating the filter for a whole grid of
(phi, theta) candidates at once (NumPy arrays over runs of observations and
candidates, densest along the near-cancellation line phi = -theta) and then
refining the best well-separated candidates with damped Newton steps.

Each fit sees one series (one symbol and price column on its hourly grid,
bounded by the calendar) inside ``applyInPandas``; Spark runs the series in
parallel.
"""

from __future__ import annotations

import math

import numpy as np

LOG_2PI = math.log(2.0 * math.pi)
BOUND = 0.9999


RUN = 48              # observations that one run may have
TOGETHER = 128        # candidates evaluated side by side


def _join(first: np.ndarray, then: np.ndarray):
    """Join neighbouring stretches of a series, each described by how it depends on the state before it.

    With x = (change, theta e) before a stretch, the state after it is normal
    with mean A x + b and covariance C, and its observations have the likelihood
    exp(h x - x J x / 2), up to a factor.  The arrays hold A, b, C, h and J
    (entries row by row, symmetric matrices without the lower one) along their
    first axis.  Joining is associative, so a series is evaluated in a few
    rounds of pairs instead of one observation after another.

    Returns the joined stretches and what joining adds to the sums of v^2/F and log F.
    """
    a11, a12, a21, a22, b1, b2, c11, c12, c22, h1, h2, j11, j12, j22 = first
    A11, A12, A21, A22, B1, B2, C11, C12, C22, H1, H2, J11, J12, J22 = then
    g11, g12, g21, g22 = J11 * c11 + J12 * c12, J11 * c12 + J12 * c22, J12 * c11 + J22 * c12, J12 * c12 + J22 * c22
    g11 += 1.0
    g22 += 1.0
    det = g11 * g22 - g12 * g21
    s11, s12, s21, s22 = g22 / det, -g12 / det, -g21 / det, g11 / det             # (1 + J c)^-1
    r1, r2 = H1 - J11 * b1 - J12 * b2, H2 - J12 * b1 - J22 * b2
    u1, u2 = s11 * r1 + s12 * r2, s21 * r1 + s22 * r2
    m1, m2 = c11 * u1 + c12 * u2, c12 * u1 + c22 * u2
    ss = -(b1 * (H1 + r1) + b2 * (H2 + r2) + m1 * r1 + m2 * r2).sum(axis=0, dtype=float)
    m1 += b1
    m2 += b2
    t11, t12, t22 = s11 * J11 + s12 * J12, s11 * J12 + s12 * J22, s21 * J12 + s22 * J22
    v11, v12, v22 = c11 * s11 + c12 * s21, c11 * s12 + c12 * s22, c12 * s12 + c22 * s22
    p11, p12, p21, p22 = s11 * a11 + s21 * a21, s11 * a12 + s21 * a22, s12 * a11 + s22 * a21, s12 * a12 + s22 * a22
    q11, q12, q21, q22 = t11 * a11 + t12 * a21, t11 * a12 + t12 * a22, t12 * a11 + t22 * a21, t12 * a12 + t22 * a22
    w11, w12, w21, w22 = A11 * v11 + A12 * v12, A11 * v12 + A12 * v22, A21 * v11 + A22 * v12, A21 * v12 + A22 * v22
    out = np.empty_like(first)
    out[0], out[1], out[2], out[3] = A11 * p11 + A12 * p21, A11 * p12 + A12 * p22, A21 * p11 + A22 * p21, A21 * p12 + A22 * p22
    out[4], out[5] = A11 * m1 + A12 * m2 + B1, A21 * m1 + A22 * m2 + B2
    out[6], out[7], out[8] = w11 * A11 + w12 * A12 + C11, w11 * A21 + w12 * A22 + C12, w21 * A21 + w22 * A22 + C22
    out[9], out[10] = a11 * u1 + a21 * u2 + h1, a12 * u1 + a22 * u2 + h2
    out[11], out[12], out[13] = a11 * q11 + a21 * q21 + j11, a11 * q12 + a21 * q22 + j12, a12 * q12 + a22 * q22 + j22
    return out, ss, np.log(det).sum(axis=0, dtype=float)


def _join_known(first: np.ndarray, then: np.ndarray):
    """:func:`_join` for stretches that end with a known change, so that only theta e is passed on: A, b, C, h, J are numbers."""
    a, b, c, h, j = first
    A, B, C, H, J = then
    det = J * c
    det += 1.0
    r = H - J * b
    u = r / det
    m = c * u
    ss = -(b * (H + r) + m * r).sum(axis=0, dtype=float)
    through = A / det
    out = np.empty_like(first)
    out[0], out[1], out[2] = through * a, A * (b + m) + B, through * A * c + C
    out[3], out[4] = a * u + h, a * a * J / det + j
    return out, ss, np.log(det).sum(axis=0, dtype=float)


class _Runs:
    """A grid series as runs of consecutive observations, none longer than ``RUN``.

    Inside a run every innovation is linear in the run's first one, so a run
    enters the likelihood through a few sums.  Neighbouring runs are then joined
    in pairs, and the pairs again, until one stretch is left.  ``real`` is the
    precision of all of it.
    """

    def __init__(self, y: np.ndarray, real=np.float64):
        self.real = real
        at = np.nonzero(~np.isnan(y))[0]
        level = y[at]
        new = np.concatenate([[True], np.diff(at) > 1])
        place = np.arange(len(at))
        place -= np.maximum.accumulate(np.where(new, place, 0))
        starts = np.nonzero(place % RUN == 0)[0]
        self.m = len(at) - 1
        self.length = np.diff(np.append(starts, len(at)))
        self.steps = np.diff(at, prepend=at[0])[starts]            # grid steps since the observation before the run
        self.kinds, self.kind = np.unique(self.steps[1:], return_inverse=True)
        self.jump = np.diff(level, prepend=level[0])[starts].astype(real)
        self.order = np.argsort(-self.length, kind="stable")
        self.moves = np.zeros((len(starts), RUN), dtype=real)                  # changes inside each run, from column 1
        inside = np.arange(1, RUN)
        rows, columns = np.nonzero(inside[None, :] < self.length[:, None])
        ends = starts[rows] + inside[columns]
        self.moves[rows, inside[columns]] = level[ends] - level[ends - 1]
        self.last_move = self.moves[np.arange(len(starts)), self.length - 1]

    def _inside(self, phi: np.ndarray, theta: np.ndarray):
        """Sums over a run's innovations e_j = c_j + a_j e_1 from j = 2 on: c^2, a c, a^2; then the last c and a.

        c_j = x_j - phi x_(j-1) - a_j x_1, where the x_j are the run's changes filtered by theta alone: one pass for
        each distinct theta serves every phi.
        """
        theta, which = np.unique(theta, return_inverse=True)
        moves, length = self.moves[self.order], self.length[self.order]
        x = np.repeat(moves[:, 1, None], len(theta), axis=1)
        xx, mx, ax, before = (np.zeros_like(x) for _ in range(4))
        scratch = np.empty_like(x)
        a = np.ones_like(theta)
        k = len(length)
        for j in range(2, int(length[0])):
            longer = int(np.searchsorted(-length, -j, side="left"))        # runs that have a change j
            k, y, part, move, a = longer, x[:longer], scratch[:longer], moves[:longer, j, None], -theta * a
            ending = int(np.searchsorted(-length, -j - 1, side="left"))
            before[ending:k] = x[ending:k]
            mx[:k] += np.multiply(y, move, out=part)
            y *= -theta
            y += move
            xx[:k] += np.multiply(y, y, out=part)
            ax[:k] += np.multiply(y, a, out=part)
        powers = (-theta) ** np.arange(int(length[0]) + 1, dtype=self.real)[:, None]
        squares = np.cumsum(powers * powers, axis=0) - 1.0                 # a^2 summed from j = 2 on
        several = np.maximum(self.length - 2, 0)
        last, aa = powers[several], squares[several]
        back = np.argsort(self.order)
        first = self.moves[:, 1, None]
        x, xx, mx, ax, before = (part[back] for part in (x, xx, mx, ax, before))
        earlier = xx + first * first - x * x                               # x_(j-1)^2, and below x_j x_(j-1) and a_j x_(j-1)
        cross, a_earlier = mx - theta * earlier, -theta * (ax + first - last * x)
        own = xx - 2.0 * first * ax + first * first * aa
        mixed, slope = cross - first * a_earlier, ax - first * aa
        x -= last * first
        own, mixed, earlier, slope, a_earlier, aa, x, before, last = (
            part[:, which] for part in (own, mixed, earlier, slope, a_earlier, aa, x, before, last))
        return own - phi * (2.0 * mixed - phi * earlier), slope - phi * a_earlier, aa, x - phi * before, last

    def _across(self, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
        """For each distinct number of grid steps between runs: how level and change depend on the state before, and their noise."""
        if len(self.kinds) == 0:
            return np.zeros((0, 7, len(phi)), dtype=self.real)
        e = phi ** np.arange(int(self.kinds.max()), dtype=self.real)[:, None]
        change = np.concatenate([np.ones_like(e[:1]), e[:-1] * (phi + theta)])      # of an innovation so many steps back
        level, level_e = np.cumsum(change, axis=0), np.cumsum(e, axis=0)
        noise = (np.cumsum(part, axis=0) for part in (level * level, level * change, change * change))
        return np.stack([part[self.kinds - 1] for part in (phi * level_e, level_e, phi * e, e, *noise)], axis=1)

    def _general(self, which: np.ndarray, inside, across, phi: np.ndarray, theta: np.ndarray):
        """Runs as stretches for :func:`_join`, and the sums of v^2/F and log F that do not depend on the state before them."""
        s0, s1, s2, c, last = (part[which] for part in inside)
        th2, later = theta * theta, which > 0
        jump, move, alone = self.jump[which[later], None], self.moves[which, 1, None], self.length[which] == 1
        lw, le, w, e, n00, n01, n11 = across[self.kind[which[later] - 1]].transpose(1, 0, 2)
        k1, k2 = n01 / n00, theta / n00
        opening, rest = np.zeros((2, 14, len(which), len(phi)), dtype=self.real)
        opening[:, later] = (w - k1 * lw, e - k1 * le, -k2 * lw, -k2 * le, k1 * jump, k2 * jump,
                             n11 - n01 * k1, theta - theta * k1, th2 - theta * k2,
                             lw * jump / n00, le * jump / n00, lw * lw / n00, lw * le / n00, le * le / n00)
        opening[6:9, ~later] = np.array([(1.0 + 2.0 * phi * theta + th2) / (1.0 - phi * phi), theta, th2])[:, None]
        more = 1.0 + s2
        pull, last = more * move + s1, theta * last
        rest[2], rest[3], rest[4], rest[5] = -phi * last, -last, self.last_move[which, None], theta * c + last * move
        rest[9], rest[10], rest[11], rest[12], rest[13] = phi * pull, pull, phi * phi * more, phi * more, more
        rest[:, alone] = 0.0
        rest[0, alone] = rest[3, alone] = 1.0
        joined, ss, logf = _join(opening, rest)
        ss += (jump * jump / n00).sum(axis=0, dtype=float) + (s0 + move * (pull + s1))[~alone].sum(axis=0, dtype=float)
        return joined, ss, logf + np.log(n00).sum(axis=0, dtype=float)

    def sums(self, phi: np.ndarray, theta: np.ndarray):
        """Sum of v^2/F and of log F over all observations after the first, for each candidate."""
        if len(phi) > TOGETHER:
            order = np.argsort(theta, kind="stable")               # candidates that share a theta share most of the work
            parts = [self.sums(phi[i], theta[i]) for i in np.split(order, range(TOGETHER, len(order), TOGETHER))]
            back = np.argsort(order)
            return tuple(np.concatenate(part)[back] for part in zip(*parts))
        inside, across = self._inside(phi, theta), self._across(phi, theta)
        # a run of one observation leaves its change unknown: it is joined with the runs up to the next longer one
        follows = np.concatenate([[True], self.length[:-1] > 1])
        plain = follows & (self.length > 1)
        plain[0] = False
        which = np.nonzero(~plain)[0]
        general, ss, logf = self._general(which, inside, across, phi, theta)
        chain = np.cumsum(follows[which])
        while (np.diff(chain) == 0).any():
            place = np.arange(len(chain)) - np.searchsorted(chain, chain)
            left = np.nonzero((place[:-1] % 2 == 0) & (np.diff(chain) == 0))[0]
            general[:, left], more_ss, more_logf = _join(general[:, left], general[:, left + 1])
            ss, logf = ss + more_ss, logf + more_logf
            general, chain = np.delete(general, left + 1, axis=1), np.delete(chain, left + 1)
        before = np.concatenate([self.last_move[:1] * 0, self.last_move])[which[follows[which]], None]
        _, _, a21, a22, _, b2, _, _, c22, h1, h2, j11, j12, j22 = general
        ss += ((j11 * before - 2.0 * h1) * before).sum(axis=0, dtype=float)
        parts = np.empty((5, int(follows.sum()), len(phi)), dtype=self.real)
        usual = plain[follows]
        parts[:, ~usual] = a22, a21 * before + b2, c22, h2 - j12 * before, j22
        if usual.any():
            parts[:, usual], more_ss, more_logf = self._usual(np.nonzero(plain)[0], inside, across, phi, theta)
            ss, logf = ss + more_ss, logf + more_logf
        while (n := parts.shape[1]) > 1:
            odd = parts[:, n - n % 2:]
            parts, more_ss, more_logf = _join_known(parts[:, 0:n - n % 2:2].copy(), parts[:, 1::2].copy())
            ss, logf = ss + more_ss, logf + more_logf
            if n % 2:
                parts = np.concatenate([parts, odd], axis=1)
        return ss, logf

    def _usual(self, which: np.ndarray, inside, across, phi: np.ndarray, theta: np.ndarray):
        """Like :meth:`_general` for runs of several observations after another such run, for :func:`_join_known`."""
        s0, s1, s2, c, last = (part[which] for part in inside)
        kind, before = self.kind[which - 1], self.last_move[which - 1, None]
        lw, le, w, e, n00, n01, n11 = across.transpose(1, 0, 2)
        k1, k2 = n01 / n00, theta / n00
        k = phi * k1 + k2
        # variance of the run's second observation, and how it depends on theta e before the run
        var = phi * (phi * (n11 - n01 * k1) + 2.0 * (theta - theta * k1)) + theta * theta - theta * k2 + 1.0
        slope, rest = (k * le - phi * e) / var, 1.0 - 1.0 / var
        counts = np.bincount(kind, minlength=len(n00))[:, None]
        logf = (counts * np.log(n00 * var)).sum(axis=0, dtype=float)
        v = self.jump[which, None] - lw[kind] * before
        mean = (self.moves[which, 1, None] - (phi * w)[kind] * before - k[kind] * v) / var[kind]
        slope, rest, scaled = slope[kind], rest[kind], v / n00[kind]
        more = 1.0 + rest * s2
        logf += np.log(more).sum(axis=0, dtype=float)
        s1 = s1 / more
        weight = var[kind] + s2 / more
        pull = weight * mean + s1
        ss = (v * scaled + (pull + s1) * mean - rest * more * s1 * s1 + s0).sum(axis=0, dtype=float)
        last = theta * last
        gain = last / more
        out = np.empty((5, *v.shape), dtype=self.real)
        out[0], out[1], out[2] = gain * slope, theta * c + gain * mean - last * rest * s1, gain * last * rest
        out[3], out[4] = le[kind] * scaled - pull * slope, (le * le / n00)[kind] + weight * slope * slope
        return out, ss, logf

    def loglik(self, phi: np.ndarray, theta: np.ndarray):
        """Log-likelihood at the variance MLE, and that variance, for each candidate."""
        if self.m == 0:
            return np.full(phi.shape, np.nan), np.full(phi.shape, np.nan)
        ss, logf = self.sums(phi.astype(self.real), theta.astype(self.real))
        sigma2 = ss / self.m
        with np.errstate(divide="ignore", invalid="ignore"):
            ll = -0.5 * self.m * (LOG_2PI + 1.0 + np.log(sigma2)) - 0.5 * logf
        return np.where(np.isfinite(ll), ll, -np.inf), sigma2


def concentrated_loglik(y: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """Log-likelihood at the variance MLE, and that variance, for each candidate."""
    return _Runs(np.asarray(y, dtype=float)).loglik(phi, theta)


def _scalar_filter(y: list, phi: float, theta: float, keep_path: bool = False):
    """Run the Kalman filter for one candidate, on Python floats.

    Returns (sum of v^2/F, sum of log F, m terms, final state, predictions).
    ``predictions`` (only with ``keep_path``) holds the one-step predicted
    level at every grid point.
    """
    first = next(i for i, v in enumerate(y) if v == v)
    a0, a1, a2 = y[first], 0.0, 0.0
    f00 = f01 = f02 = 0.0
    f11, f12 = (1.0 + 2.0 * phi * theta + theta * theta) / (1.0 - phi * phi), theta
    th2 = theta * theta
    f22 = th2
    ss = logf = 0.0
    m = 0
    log = math.log
    preds = [math.nan] * len(y) if keep_path else None
    settled = True
    for t in range(first + 1, len(y)):
        n0 = a0 + phi * a1 + a2
        n1 = phi * a1 + a2
        if settled:
            p00 = phi * (phi * f11 + f12) + phi * f12 + f22 + 1.0
            p01 = p11 = p00
        else:
            u01 = f01 + phi * f11 + f12
            u02 = f02 + phi * f12 + f22
            u11 = phi * f11 + f12
            u12 = phi * f12 + f22
            p00 = f00 + phi * f01 + f02 + phi * u01 + u02 + 1.0
            p01 = phi * f01 + f02 + phi * u11 + u12 + 1.0
            p11 = phi * u11 + u12 + 1.0
        if keep_path:
            preds[t] = n0
        yt = y[t]
        if yt == yt:
            v = yt - n0
            ss += v * v / p00
            logf += log(p00)
            m += 1
            if settled:
                a0, a1, a2 = yt, n1 + v, theta / p00 * v
                f11 = f12 = 0.0
            else:
                a0, a1, a2 = yt, n1 + p01 / p00 * v, theta / p00 * v
                f11, f12 = p11 - p01 * p01 / p00, theta - p01 * theta / p00
            f00 = f01 = f02 = 0.0
            f22 = th2 - th2 / p00
            settled = True
        else:
            a0, a1, a2 = n0, n1, 0.0
            f00, f01, f02 = p00, p01, theta
            f11, f12, f22 = p11, theta, th2
            settled = False
    return ss, logf, m, (a0, a1, a2), preds


def _climb(runs: _Runs, phi: np.ndarray, theta: np.ndarray, iterations: int = 40):
    """Climb the concentrated likelihood from every start by damped Newton steps: (phi, theta, likelihood) arrays."""
    def value(points):
        out, inside = np.full(points.shape[:-1], -np.inf), (np.abs(points) < 1.0).all(axis=-1)
        out[inside] = runs.loglik(*points[inside].T)[0]
        return out

    def near(at, h):
        """The points of a difference stencil around each position."""
        return at + np.array([[1, 0], [-1, 0], [0, 1], [0, -1], [1, 1]])[:, None, :] * h[:, None]

    at, h, climbing = np.stack([phi, theta], axis=1), np.full(len(phi), 1e-4), np.arange(len(phi))
    found = value(np.concatenate([at[None], near(at, h)]))
    best, around, known = found[0], found[1:], np.ones(len(phi), dtype=bool)
    for _ in range(iterations):
        if len(climbing) == 0:
            break
        if len(new := climbing[~known[climbing]]):
            around[:, new] = value(near(at[new], h[new]))
        known[climbing] = False
        steps, going = {}, []
        for i, (fxp, fxm, fyp, fym, fxy) in zip(climbing, around[:, climbing].T):
            if not np.isfinite([fxp, fxm, fyp, fym, fxy]).all():
                h[i] /= 10.0
                if h[i] >= 1e-9:
                    going.append(i)
                continue
            grad = np.array([fxp - fxm, fyp - fym]) / (2 * h[i])
            hxy = fxy - fxp - fyp + best[i]
            H = np.array([[fxp - 2 * best[i] + fxm, hxy], [hxy, fyp - 2 * best[i] + fym]]) / h[i] ** 2
            eig = np.linalg.eigvalsh(H)
            if eig.max() >= 0:
                # shift towards a negative definite matrix (Levenberg-Marquardt) on flat ridges
                H = H - (eig.max() + 1e-3 * abs(eig.min()) + 1e-9) * np.eye(2)
            steps[i] = -np.linalg.solve(H, grad)
        for shares in 0.5 ** np.arange(3), 0.5 ** np.arange(3, 20):
            if not steps:
                break
            which = np.array(list(steps))
            to = np.clip(at[which] + shares[:, None, None] * np.array([steps[i] for i in which]), -BOUND, BOUND)
            # most whole steps are taken, so the stencil around their ends is evaluated along with them
            found = value(np.concatenate([to, near(to[0], h[which])]) if shares[0] == 1.0 else to)
            for j, i in enumerate(which):
                better = np.nonzero(found[:len(shares), j] > best[i])[0]
                if len(better) == 0:
                    continue
                k, step = better[0], steps.pop(i)
                gain, way = found[k, j] - best[i], np.abs(to[k, j] - at[i]).sum()
                at[i], best[i] = to[k, j], found[k, j]
                if shares[k] == 1.0:
                    around[:, i], known[i] = found[len(shares):, j], True
                if way > 1e-10 and gain > 1e-9 * abs(best[i]) and np.abs(shares[k] * step).max() >= 1e-9:
                    going.append(i)
        climbing = np.array(sorted(going), dtype=np.int64)
    phi, theta = at.T
    return phi, theta, best


def _candidates(coarse: int = 21) -> tuple[np.ndarray, np.ndarray]:
    """Starting points: a regular grid plus a dense band along phi = -theta.

    Near-cancelling AR and MA terms give likelihood ridges close to that
    line, narrower than the regular grid's spacing.
    """
    axis = np.linspace(-0.95, 0.95, coarse)
    P, T = np.meshgrid(axis, axis, indexing="ij")
    along = np.linspace(-0.98, 0.98, 99)
    across = np.linspace(-0.06, 0.06, 7)
    bp = np.repeat(along, len(across))
    bt = np.clip(-bp + np.tile(across, len(along)), -0.99, 0.99)
    # rounded, so that points meant to share a theta do
    return np.concatenate([P.ravel(), bp]), np.concatenate([T.ravel(), bt]).round(12)


def fit_arima111(y: np.ndarray, coarse: int = 21, starts: int = 8):
    """Maximum-likelihood (phi, theta, sigma2, loglik, n_obs, converged) for one grid series.

    A first pass scores the candidate points; damped Newton steps then climb
    from the ``starts`` best well-separated ones and the highest summit wins.
    """
    y = np.asarray(y, dtype=float)
    n_obs = int((~np.isnan(y)).sum())
    if n_obs < 3:
        return None
    runs = _Runs(y)
    cp, ct = _candidates(coarse)
    # single precision is enough to rank the candidates
    unit = float(np.abs(np.diff(y[~np.isnan(y)])).mean()) or 1.0
    ll, _ = _Runs(y / unit, np.float32).loglik(cp, ct)
    order = np.argsort(-ll)
    chosen: list[int] = []
    for i in order:
        if not np.isfinite(ll[i]) or len(chosen) == starts:
            break
        if all(abs(cp[i] - cp[j]) + abs(ct[i] - ct[j]) > 0.1 for j in chosen):
            chosen.append(int(i))
    best_ll, phi, theta = -math.inf, 0.0, 0.0
    if chosen:
        summits = _climb(runs, cp[chosen], ct[chosen])
        phi, theta, best_ll = (float(v[np.argmax(summits[2])]) for v in summits)
    ss, _, m, _, _ = _scalar_filter(y.tolist(), phi, theta)
    converged = bool(math.isfinite(best_ll) and abs(phi) < BOUND - 1e-4 and abs(theta) < BOUND - 1e-4)
    return phi, theta, ss / m, best_ll, n_obs, converged


def one_step_predictions(y: np.ndarray, phi: float, theta: float) -> np.ndarray:
    """Predicted level at each grid point from all observations strictly before it."""
    *_, preds = _scalar_filter(np.asarray(y, float).tolist(), phi, theta, keep_path=True)
    return np.asarray(preds, dtype=float)


def final_state(y: np.ndarray, phi: float, theta: float):
    """Filtered state (level, w, theta*e) after the last grid point."""
    _, _, _, state, _ = _scalar_filter(np.asarray(y, float).tolist(), phi, theta)
    return tuple(float(v) for v in state)


def forecast_from_state(state, phi: float, steps: int) -> np.ndarray:
    """Expected level 1..steps grid points after the filtered state."""
    a0, a1, a2 = state
    out = np.empty(steps)
    for h in range(steps):
        a0, a1, a2 = a0 + phi * a1 + a2, phi * a1 + a2, 0.0
        out[h] = a0
    return out


# ---------------------------------------------------------------------------
# ARMA(p, q) with a constant by Hannan-Rissanen, for many short windows at once
# ---------------------------------------------------------------------------

def hannan_rissanen_one_step(windows: np.ndarray, p: int = 2, q: int = 2, long_ar: int = 20):
    """One-step forecasts after each row of ``windows`` (origins x window length).

    Stage 1 fits a long autoregression by least squares to estimate the
    innovations; stage 2 regresses each value on a constant, p lags and q
    lagged innovations.  Returns (forecast, ok) arrays; ``ok`` is False where a
    regression was singular.
    """
    n_orig, width = windows.shape
    fc = np.full(n_orig, np.nan)
    ok = np.zeros(n_orig, dtype=bool)
    L = min(long_ar, width // 4)
    for i in range(n_orig):
        x = windows[i]
        if np.isnan(x).any() or np.ptp(x) == 0:
            continue
        X1 = np.column_stack([np.ones(width - L)] + [x[L - j:width - j] for j in range(1, L + 1)])
        b1, _, r1, _ = np.linalg.lstsq(X1, x[L:], rcond=None)
        if r1 < X1.shape[1]:
            continue
        e = np.full(width, np.nan)
        e[L:] = x[L:] - X1 @ b1
        start = L + max(p, q)
        rows = np.arange(start, width)
        X2 = np.column_stack([np.ones(len(rows))] + [x[rows - j] for j in range(1, p + 1)]
                             + [e[rows - j] for j in range(1, q + 1)])
        b2, _, r2, _ = np.linalg.lstsq(X2, x[rows], rcond=None)
        if r2 < X2.shape[1]:
            continue
        resid = x[rows] - X2 @ b2
        e2 = e.copy()
        e2[rows] = resid
        nxt = np.concatenate([[1.0], x[width - 1:width - 1 - p:-1] if p else [],
                              e2[width - 1:width - 1 - q:-1] if q else []])
        fc[i] = float(nxt @ b2)
        ok[i] = True
    return fc, ok
