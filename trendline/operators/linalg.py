"""Small dense linear algebra on per-row moments, batched over Arrow.

Fits are reduced to moments by native Spark aggregates (``avg`` and
``covar_pop``, over groups or window frames). What is left per row is a
p-by-p problem with p <= 4. Solving it needs rank detection and a
minimum-norm answer when features are collinear, which native expressions
cannot express, so it runs in a vectorised pandas UDF: each Arrow batch is
stacked into ``(B, p, p)`` arrays and solved with one batched NumPy call.
The UDFs are closures over NumPy only, so executors need no copy of this
package.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pair_index(p: int) -> list[tuple[int, int]]:
    """Upper-triangle index pairs (i <= j) of a p-by-p symmetric matrix."""
    return [(i, j) for i in range(p) for j in range(i, p)]


def make_solver(p: int):
    """A pandas UDF returning least-squares or ridge weights from moments.

    Inputs, all double columns: ``n``, the p(p+1)/2 feature covariances in
    :func:`pair_index` order, the p feature-target covariances, ``alpha`` and
    ``standardize`` (1.0 or 0.0). Output: struct of ``b0 .. b{p-1}``.

    It solves ``(C + (alpha / n) * D) b = c`` with ``D = diag(C)`` when
    standardising, else the identity. Constant features get weight 0. With
    ``alpha = 0`` and collinear features it returns the minimum-norm weights.
    The system is scaled to unit diagonal before the eigen-decomposition so
    that features of very different magnitudes are treated alike.
    """
    pairs = pair_index(p)
    schema = T.StructType([T.StructField(f"b{i}", T.DoubleType()) for i in range(p)])

    def solve(n, *cols):
        import numpy as np
        import pandas as pd

        nn = n.to_numpy(dtype=float)
        B = len(nn)
        cov = np.zeros((B, p, p))
        for (i, j), s in zip(pairs, cols[:len(pairs)]):
            v = s.to_numpy(dtype=float)
            cov[:, i, j] = v
            cov[:, j, i] = v
        cxy = np.stack([s.to_numpy(dtype=float) for s in cols[len(pairs):len(pairs) + p]], axis=1)
        alpha = cols[len(pairs) + p].to_numpy(dtype=float)
        standardize = cols[len(pairs) + p + 1].to_numpy(dtype=float) > 0.5
        ok = np.isfinite(nn) & (nn > 0) & np.isfinite(cov).all(axis=(1, 2)) & np.isfinite(cxy).all(axis=1)
        cov = np.where(ok[:, None, None], cov, 0.0)
        cxy = np.where(ok[:, None], cxy, 0.0)
        var = np.diagonal(cov, axis1=1, axis2=2)
        # Within one partition the variance of a constant is exactly 0; merged moments are cleared by the caller.
        active = var > 0
        s = np.where(active, np.sqrt(np.where(active, var, 1.0)), 1.0)
        R = cov / (s[:, :, None] * s[:, None, :])
        both = active[:, :, None] & active[:, None, :]
        R = np.where(both, R, 0.0)
        eye = np.eye(p)[None, :, :]
        R = R + np.where(active[:, :, None], 0.0, 1.0) * eye
        r = np.where(active, cxy / s, 0.0)
        d = np.where(standardize[:, None], 1.0, 1.0 / (s * s))
        lam = np.where(nn > 0, alpha / np.where(nn > 0, nn, 1.0), 0.0)
        A = R + (lam[:, None] * d)[:, :, None] * eye
        w, V = np.linalg.eigh(A)
        tol = 1e-14 * np.maximum(w.max(axis=1, keepdims=True), 1e-300)
        null = w <= tol
        inv_w = np.where(null, 0.0, 1.0 / np.where(null, 1.0, w))
        beta = np.einsum("bij,bj,bkj,bk->bi", V, inv_w, V, r)
        b = np.where(active, beta / s, 0.0)
        if null.any():
            N = (V / s[:, :, None]) * null[:, None, :] * active[:, :, None]
            G = np.einsum("bki,bkj->bij", N, N)
            coef = np.einsum("bij,bj->bi", np.linalg.pinv(G), np.einsum("bki,bk->bi", N, b))
            b = b - np.einsum("bij,bj->bi", N, coef)
        b = np.where(ok[:, None], b, np.nan)
        out = pd.DataFrame({f"b{i}": b[:, i] for i in range(p)})
        return out.where(pd.notna(out), None)

    return F.pandas_udf(solve, schema)


def solve_weights(p: int, n: Column, cov: dict[tuple[int, int], Column], cxy: list[Column],
                  alpha: Column, standardize: Column) -> Column:
    """Struct of weights ``b0 .. b{p-1}`` from moment columns (see :func:`make_solver`)."""
    solver = make_solver(p)
    args = [n.cast("double")] + [cov[ij].cast("double") for ij in pair_index(p)] + \
        [c.cast("double") for c in cxy] + [alpha.cast("double"), standardize.cast("double")]
    return solver(*args)


def make_condition_number():
    """A pandas UDF: sqrt(max/min eigenvalue) of a 4x4 Gram matrix, infinity when singular.

    Inputs: ``n`` and the 10 upper-triangle sums of products in
    :func:`pair_index` order. The Gram route squares the conditioning, so a
    smallest eigenvalue at or below 1e-15 of the largest counts as zero.
    """
    pairs = pair_index(4)

    def cond(n, *cols):
        import numpy as np
        import pandas as pd

        B = len(n)
        G = np.zeros((B, 4, 4))
        for (i, j), s in zip(pairs, cols):
            v = s.to_numpy(dtype=float)
            G[:, i, j] = v
            G[:, j, i] = v
        good = np.isfinite(G).all(axis=(1, 2))
        w = np.linalg.eigvalsh(np.where(good[:, None, None], G, 0.0))
        hi = w.max(axis=1)
        lo = w.min(axis=1)
        singular = (lo <= 1e-15 * hi) | (n.to_numpy(dtype=float) < 4)
        with np.errstate(divide="ignore", invalid="ignore"):
            out = np.where(singular, np.inf, np.sqrt(hi / np.where(singular, 1.0, lo)))
        out = np.where(good & (hi > 0), out, np.inf)
        return pd.Series(out)

    return F.pandas_udf(cond, T.DoubleType())
