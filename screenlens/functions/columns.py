"""Column expressions shared by the operators; all run inside the JVM."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0 (metrics convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def nan_to_null(c: Column) -> Column:
    """NULL for NaN, the value otherwise."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def md5_key(prefix: str, key: Column) -> Column:
    """Lower-case hex MD5 of the text '<prefix>' followed by the decimal key."""
    return F.md5(F.concat(F.lit(prefix), key.cast("string")))


def hashed_uniform(*parts: Column) -> Column:
    """A uniform draw in [0, 1) from a 64-bit hash of the given columns.

    The draw depends only on the values, never on partitioning or row order.
    """
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 12)
    return bits.cast("double") / F.lit(TWO_POW_52)


def hashed_uniforms(seed: int, key: int, samples: np.ndarray, n_features: int) -> np.ndarray:
    """What :func:`hashed_uniform` gives for (seed, key, sample, feature, part) with the parts 0 and 1.

    An array (2, n_features, samples) for tasks that draw many samples of one row at once.
    """
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in _XXH64)

    def mixed(h: np.ndarray) -> np.ndarray:
        h = (h ^ (h >> np.uint64(33))) * p2
        h = (h ^ (h >> np.uint64(29))) * p3
        return h ^ (h >> np.uint64(32))

    def rotated(h: np.ndarray, bits: int) -> np.ndarray:
        return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))

    def with_int(h: np.ndarray, value: np.ndarray) -> np.ndarray:
        h = (h + p5 + np.uint64(4)) ^ ((value.astype(np.int64).view(np.uint64) & np.uint64(0xFFFFFFFF)) * p1)
        return mixed(rotated(h, 23) * p2 + p3)

    h = with_int(np.array([42], dtype=np.uint64), np.array([seed]))
    h = (h + p5 + np.uint64(8)) ^ (rotated(np.array([key], dtype=np.int64).view(np.uint64) * p2, 31) * p1)
    h = with_int(mixed(rotated(h, 27) * p1 + p4), samples)
    out = np.empty((2, n_features, len(samples)))
    for j in range(n_features):  # one feature at a time, so that the steps stay within a core's cache
        of_feature = with_int(h, np.array([j]))
        for part in range(2):
            out[part, j] = with_int(of_feature, np.array([part])) >> np.uint64(12)
    out /= TWO_POW_52
    return out


# The multipliers of XXH64, the hash behind hashed_uniform.
_XXH64 = (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)

# Coefficients of Wichura's AS 241 (PPND16) rational approximations of the
# inverse standard normal CDF: central region, then the two tail regions.
_A = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
      13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
      33430.575583588128105, 2509.0809287301226727]
_B = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
      21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
      5226.495278852545925]
_C = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
      3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
      0.0227238449892691845833, 7.7454501427834140764e-4]
_D = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
      0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
      1.05075007164441684324e-9]
_E = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
      0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
      7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
      2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def inverse_normal_cdf(p: Column) -> Column:
    """Quantile of the standard normal distribution at probability p in (0, 1)."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    r_tail = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    near = _poly(_C, r_tail - F.lit(1.6)) / _poly(_D, r_tail - F.lit(1.6))
    far = _poly(_E, r_tail - F.lit(5.0)) / _poly(_F, r_tail - F.lit(5.0))
    tail = F.when(r_tail <= F.lit(5.0), near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= F.lit(0.425), central).otherwise(signed_tail)


def normal_quantiles(p: np.ndarray) -> np.ndarray:
    """:func:`inverse_normal_cdf` of an array."""

    def ratio(above: list[float], below: list[float], x: np.ndarray) -> np.ndarray:
        sums = []
        for coefs in (above, below):
            total = np.full_like(x, coefs[-1])
            for c in reversed(coefs[:-1]):
                total *= x
                total += c
            sums.append(total)
        return sums[0] / sums[1]

    q = p - 0.5
    out = q * ratio(_A, _B, 0.180625 - q * q)
    tail = np.abs(q) > 0.425
    r = np.sqrt(-np.log(np.minimum(p[tail], 1.0 - p[tail])))
    size = np.where(r <= 5.0, ratio(_C, _D, r - 1.6), ratio(_E, _F, r - 5.0))
    out[tail] = np.copysign(size, q[tail])
    return out


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
