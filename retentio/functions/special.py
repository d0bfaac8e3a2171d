"""Special functions as Spark column expressions (and their scalar twins).

Spark has no log-gamma, digamma or hypergeometric function, and the model
likelihoods need them per customer. They are written here with built-in
arithmetic so they stay inside whole-stage code generation:

* ``lgamma`` / ``digamma``: shift the argument up by 10 with the recurrence,
  then use the Stirling / asymptotic series (error below 1e-13 for z > 0);
* ``hyp2f1``: the Gauss series summed with ``aggregate`` over a per-row number
  of terms chosen from ``z`` so the tail is below 1e-16 relative.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 10
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def lgamma(z) -> Column:
    """ln Gamma(z) for z > 0."""
    z = _col(z)
    w = z + F.lit(float(_SHIFT))
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    series = (
        (w - F.lit(0.5)) * F.log(w)
        - w
        + F.lit(_HALF_LOG_2PI)
        + inv * (F.lit(1 / 12) + inv2 * (F.lit(-1 / 360) + inv2 * (F.lit(1 / 1260) + inv2 * (F.lit(-1 / 1680) + inv2 * F.lit(1 / 1188)))))
    )
    prod_a = z * (z + 1) * (z + 2) * (z + 3) * (z + 4)
    prod_b = (z + 5) * (z + 6) * (z + 7) * (z + 8) * (z + 9)
    return series - F.log(prod_a) - F.log(prod_b)


def digamma(z) -> Column:
    """psi(z) = d/dz ln Gamma(z) for z > 0."""
    z = _col(z)
    w = z + F.lit(float(_SHIFT))
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    series = (
        F.log(w)
        - F.lit(0.5) * inv
        - inv2 * (F.lit(1 / 12) + inv2 * (F.lit(-1 / 120) + inv2 * (F.lit(1 / 252) + inv2 * (F.lit(-1 / 240) + inv2 * F.lit(1 / 132)))))
    )
    shift = F.lit(0.0)
    for j in range(_SHIFT):
        shift = shift + F.lit(1.0) / (z + F.lit(float(j)))
    return series - shift


def lgamma_scalar(z: float) -> float:
    return math.lgamma(z)


def digamma_scalar(z: float) -> float:
    """psi(z) for z > 0, same method as the column version."""
    acc = 0.0
    while z < _SHIFT:
        acc -= 1.0 / z
        z += 1.0
    inv2 = 1.0 / (z * z)
    return acc + math.log(z) - 0.5 / z - inv2 * (1 / 12 + inv2 * (-1 / 120 + inv2 * (1 / 252 + inv2 * (-1 / 240 + inv2 / 132))))


def hyp2f1(a: Column, b: Column, c: Column, z: Column) -> Column:
    """Gauss hypergeometric 2F1(a, b; c; z) for 0 <= z < 1 by direct series summation, with as many terms as z needs."""
    terms = F.greatest(F.lit(16), (F.ceil(F.lit(-40.0) / F.log(F.greatest(z, F.lit(1e-300)))) + F.lit(16)).cast("int"))
    ks = F.sequence(F.lit(0), terms - F.lit(1))
    init = F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s"))

    def step(acc: Column, k: Column) -> Column:
        kd = k.cast("double")
        t = acc["t"] * (a + kd) * (b + kd) / ((c + kd) * (kd + F.lit(1.0))) * z
        return F.struct(t.alias("t"), (acc["s"] + t).alias("s"))

    return F.aggregate(ks, init, step, lambda acc: acc["s"])


def lgamma_array(z):
    """ln Gamma(z) for an array of z > 0 (NumPy), same method as the column version."""
    import numpy as np

    z = np.asarray(z, dtype=float)
    w = z + _SHIFT
    inv = 1.0 / w
    inv2 = inv * inv
    series = (w - 0.5) * np.log(w) - w + _HALF_LOG_2PI + inv * (1 / 12 + inv2 * (-1 / 360 + inv2 * (1 / 1260 + inv2 * (-1 / 1680 + inv2 / 1188))))
    shift = np.zeros_like(z)
    for j in range(_SHIFT):
        shift += np.log(z + j)
    return series - shift


def digamma_array(z):
    """psi(z) for an array of z > 0 (NumPy), same method as the column version."""
    import numpy as np

    z = np.asarray(z, dtype=float)
    w = z + _SHIFT
    inv = 1.0 / w
    inv2 = inv * inv
    series = np.log(w) - 0.5 * inv - inv2 * (1 / 12 + inv2 * (-1 / 120 + inv2 * (1 / 252 + inv2 * (-1 / 240 + inv2 / 132))))
    shift = np.zeros_like(z)
    for j in range(_SHIFT):
        shift += 1.0 / (z + j)
    return series - shift
