"""Eigenvalues and eigenvectors of integer matrices through their exact characteristic polynomial."""

from __future__ import annotations

from math import isqrt, log2

import numpy as np

#: Bits behind the point of eigenvalues and eigenvectors.
ROOT_BITS = 64
VECTOR_BITS = 256


def primes_below(top: int, count: int) -> list[int]:
    """The `count` largest primes below top, at most 2^31, by a sieve over the last numbers before it."""
    start = top - 40 * count - 1000
    small = np.ones(isqrt(top) + 1, bool)
    is_prime = np.ones(top - start, bool)
    for q in range(2, len(small)):
        if small[q]:
            small[q * q :: q] = False
            is_prime[-start % q :: q] = False
    return [int(p) for p in start + np.flatnonzero(is_prime)[::-1][:count]]


def coefficient_bits(matrix: np.ndarray) -> int:
    """Bits that any coefficient needs, for a matrix without negative eigenvalues, sign included."""
    size, trace = len(matrix), int(np.trace(matrix))
    return int(size * log2(1 + trace / size)) + 3


def _inverse(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """a^(p-2) modulo each prime: the inverse, and 0 for 0."""
    out, power = np.ones_like(a), p - 2
    while power.any():
        out = np.where(power & 1, out * a % p, out)
        a, power = a * a % p, power >> 1
    return out


def polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """The characteristic polynomial modulo each prime, lowest power first, for all primes at once.

    Similar matrices share the polynomial, so the matrix is first brought to Hessenberg form.
    """
    size, each = len(matrix), np.arange(len(primes))
    p = np.array(primes, np.int64)
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    row, cell = p[:, None], p[:, None, None]
    for k in range(size - 2):
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(1)
        h[each, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[each, pivot]
        h[each, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[each, :, pivot]
        factor = h[:, k + 2 :, k] * _inverse(h[:, k + 1, k], p)[:, None] % row
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, None, k + 1]) % cell
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factor[:, None] % cell).sum(2)) % row
    # polys[m] belongs to the leading m rows and columns
    polys = np.zeros((size + 1, len(primes), size + 1), np.int64)
    polys[0, :, 0] = 1
    for m in range(1, size + 1):
        new = np.roll(polys[m - 1], 1, axis=1) - h[:, m - 1, m - 1, None] * polys[m - 1] % row
        below = np.ones_like(p)
        for i in range(m - 1, 0, -1):
            below = below * h[:, i, i - 1] % p
            new -= (below * h[:, i - 1, m - 1] % p)[:, None] * polys[i - 1] % row
        polys[m] = new % row
    return polys[size]


def combined(residues: np.ndarray, primes: list[int]) -> list[int]:
    """The integers, negative ones included, that leave these residues, by the Chinese remainder theorem."""
    product = 1
    for q in primes:
        product *= q
    parts = [product // q * pow(product // q, -1, q) for q in primes]
    out = [sum(int(r) * part for r, part in zip(column, parts)) % product for column in residues.T]
    return [c - product if c > product // 2 else c for c in out]


def _roots_above(poly: list[int], x: int) -> int:
    """How many roots exceed x > 0, repeated ones counted; exact where all roots are real (Descartes)."""
    shifted = np.array([c * x**k for k, c in enumerate(poly)][::-1], object)
    for last in range(len(poly), 1, -1):
        shifted[:last] = np.cumsum(shifted[:last])
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], count: int) -> list[int]:
    """The largest positive roots of a monic polynomial with real roots, in units of 2^-ROOT_BITS.

    Each root is first set apart from the others by counting, then narrowed down by the sign of
    the polynomial. Roots that are equal to the last unit are found by counting alone.
    """
    size = len(poly) - 1
    poly = [c << ROOT_BITS * (size - k) for k, c in enumerate(poly)]
    signs = [c > 0 for c in poly if c]
    positive = sum(a != b for a, b in zip(signs, signs[1:]))
    top = 1 << (max(1, -poly[-2]).bit_length())
    out = []
    for k in range(1, min(count, positive) + 1):
        low, high, above_low, above_high = 0, out[-1] + 1 if out else top, positive, 0
        if out:
            above_high = _roots_above(poly, high)
        while high - low > 1:
            middle = (low + high) // 2
            if above_low == k and above_high == k - 1:
                value = 0
                for c in reversed(poly):
                    value = value * middle + c
                exceeds = value != 0 and (value < 0) == (k % 2 == 1)
                low, high = (middle, high) if exceeds else (low, middle)
                continue
            above = _roots_above(poly, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        out.append(high)
    return out


def _solved(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x of a x = b in fixed-point numbers, by elimination with row swaps."""
    a, b, size = a.copy(), b.copy(), len(a)
    for k in range(size):
        best = k + int(np.argmax([abs(v) for v in a[k:, k]]))
        a[[k, best]], b[[k, best]] = a[[best, k]], b[[best, k]]
        # an exact eigenvalue leaves a zero here, and the least number serves as well
        a[k, k] = a[k, k] or 1
        factor = np.array([(v << VECTOR_BITS) // a[k, k] for v in a[k + 1 :, k]], object)
        a[k + 1 :, k:] -= factor[:, None] * a[k, k:] >> VECTOR_BITS
        b[k + 1 :] -= factor * b[k] >> VECTOR_BITS
    x = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        x[k] = ((b[k] << VECTOR_BITS) - (a[k, k + 1 :] * x[k + 1 :]).sum()) // a[k, k]
    return x


def _unit(x: np.ndarray) -> np.ndarray:
    """x at length 1; x keeps all its digits whatever its size."""
    norm = isqrt(sum(int(v) ** 2 for v in x)) or 1
    return np.array([(int(v) << VECTOR_BITS) // norm for v in x], object)


def eigenvectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit eigenvector for each root, in double precision; those of equal roots are orthogonal.

    Near a root the shifted matrix all but has a null space, and solving with it turns any vector there.
    """
    size = len(matrix)
    draw = np.random.default_rng(0)
    found: list[np.ndarray] = []
    for k, root in enumerate(roots):
        shifted = np.array([[int(v) << VECTOR_BITS for v in line] for line in matrix], object)
        shifted[np.diag_indices(size)] -= root << (VECTOR_BITS - ROOT_BITS)
        x = np.array([int(v) << VECTOR_BITS - 20 for v in draw.integers(1, 1 << 20, size)], object)
        for _ in range(2):
            x = _unit(_solved(shifted, x))
            for other, v in zip(roots, found):
                if abs(other - root) <= 2:
                    x = x - ((x * v).sum() * v >> 2 * VECTOR_BITS)
            x = _unit(x)
        found.append(x)
    return np.array([[int(v) / (1 << VECTOR_BITS) for v in x] for x in found], float).reshape(len(roots), size)
