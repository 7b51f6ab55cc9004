"""Kernel functions as Column expressions over ``array<double>`` pairs.

Gaussian:   k(p, l) = exp(-|p - l|^2 / (2 sigma^2))   (gamma = 1 / (2 sigma^2))
Polynomial: k(p, l) = (1 + p . l)^degree
RBF:        k(p, l) = exp(-gamma |p - l|^2)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hingeline.functions.vectors import _col, dot, sqdist


def gaussian(p, l, sigma) -> Column:
    sigma = _col(sigma) if not isinstance(sigma, (int, float)) else F.lit(float(sigma))
    return F.exp(-sqdist(p, l) / (F.lit(2.0) * sigma * sigma))


def polynomial(p, l, degree) -> Column:
    degree = _col(degree) if not isinstance(degree, (int, float)) else F.lit(degree)
    return F.pow(F.lit(1.0) + dot(p, l), degree)


def rbf(p, l, gamma) -> Column:
    gamma = _col(gamma) if not isinstance(gamma, (int, float)) else F.lit(float(gamma))
    return F.exp(-gamma * sqdist(p, l))



def gaussian_row(p, centers, sigma) -> Column:
    return F.transform(_col(centers), lambda c: gaussian(p, c, sigma))


def polynomial_row(p, centers, degree) -> Column:
    return F.transform(_col(centers), lambda c: polynomial(p, c, degree))
