"""SimHash fingerprints of word lists, and Hamming distance between fingerprints.

Token hash (width b = 64 or 128): for the UTF-16 code units c[0..n) of a token,
``x = c[0] * 128``; then for every unit, the first included,
``x = ((x * 1000003) XOR c[i]) mod 2**b``; the hash is ``x XOR n``. A character outside
the BMP counts as two units; the empty token hashes to 0.

Fingerprint: every word occurrence votes on every bit with its token hash, with no
weights; bit i is 1 when ``2 * (occurrences with bit i set) >= occurrences``. Ties give
1, so a message without words is all ones (-1 as a signed 64-bit value).

The arithmetic is modular 64-bit multiplication, which Spark SQL (with ANSI overflow
checks) cannot express as a plain expression, so it runs in pandas UDFs that process a
whole Arrow batch with NumPy: unsigned 64-bit operations wrap exactly as the definition
wants, and each distinct token in a batch is hashed once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

MULTIPLIER = 1000003

_M64 = np.uint64(MULTIPLIER)
_MASK32 = np.uint64(0xFFFFFFFF)
_S32 = np.uint64(32)


def _utf16_units(tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenated UTF-16 code units of the tokens, with per-token start and length."""
    encoded = [t.encode("utf-16-le", "surrogatepass") for t in tokens]
    lengths = np.fromiter((len(e) // 2 for e in encoded), dtype=np.int64, count=len(encoded))
    units = np.frombuffer(b"".join(encoded), dtype="<u2").astype(np.uint64)
    starts = np.zeros(len(encoded), dtype=np.int64)
    if len(encoded) > 1:
        np.cumsum(lengths[:-1], out=starts[1:])
    return units, starts, lengths


def token_hash64(tokens) -> np.ndarray:
    """64-bit token hashes of a sequence of strings, as uint64."""
    units, starts, lengths = _utf16_units(tokens)
    x = np.zeros(len(lengths), dtype=np.uint64)
    nonempty = lengths > 0
    x[nonempty] = units[starts[nonempty]] << np.uint64(7)
    for j in range(int(lengths.max(initial=0))):
        active = np.nonzero(lengths > j)[0]
        x[active] = (x[active] * _M64) ^ units[starts[active] + j]
    x ^= lengths.astype(np.uint64)
    return x


def _mul128(hi: np.ndarray, lo: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """(hi, lo) * m mod 2**128 for a multiplier below 2**32, on uint64 limbs."""
    mm = np.uint64(m)
    lo_lo = (lo & _MASK32) * mm            # < 2**52
    lo_hi = (lo >> _S32) * mm              # < 2**52
    mid = lo_hi + (lo_lo >> _S32)          # no overflow: < 2**53
    new_lo = (mid << _S32) | (lo_lo & _MASK32)
    new_hi = hi * mm + (mid >> _S32)       # wraps mod 2**64
    return new_hi, new_lo


def token_hash128(tokens) -> tuple[np.ndarray, np.ndarray]:
    """128-bit token hashes as (high, low) uint64 limbs."""
    units, starts, lengths = _utf16_units(tokens)
    hi = np.zeros(len(lengths), dtype=np.uint64)
    lo = np.zeros(len(lengths), dtype=np.uint64)
    nonempty = lengths > 0
    lo[nonempty] = units[starts[nonempty]] << np.uint64(7)
    for j in range(int(lengths.max(initial=0))):
        active = np.nonzero(lengths > j)[0]
        h, l = _mul128(hi[active], lo[active], MULTIPLIER)
        hi[active] = h
        lo[active] = l ^ units[starts[active] + j]
    lo ^= lengths.astype(np.uint64)
    return hi, lo


def _flatten(word_lists: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a Series of word arrays: the words, each word's row, and row sizes."""
    sizes = np.fromiter(
        (0 if w is None else len(w) for w in word_lists), dtype=np.int64, count=len(word_lists)
    )
    flat = [t for w in word_lists if w is not None for t in w]
    rows = np.repeat(np.arange(len(word_lists)), sizes)
    return np.asarray(flat, dtype=object), rows, sizes


def _hash_unique(flat: np.ndarray, hasher):
    """Hash each distinct word of a batch once and map the hashes back to occurrences."""
    codes, uniques = pd.factorize(flat)
    hashed = hasher(list(uniques))
    if isinstance(hashed, tuple):
        return tuple(h[codes] for h in hashed)
    return hashed[codes]


def _vote(hashes: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Majority vote per row over 64 bits of uint64 hashes; returns uint64 fingerprints."""
    n_rows = len(sizes)
    out = np.zeros(n_rows, dtype=np.uint64)
    for bit in range(64):
        ones = np.bincount(
            rows, weights=((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.float64),
            minlength=n_rows,
        )
        set_bit = 2 * ones >= sizes
        out |= set_bit.astype(np.uint64) << np.uint64(bit)
    return out


def fingerprint64_batch(word_lists: pd.Series) -> np.ndarray:
    """Signed 64-bit SimHash fingerprints for a batch of word lists."""
    flat, rows, sizes = _flatten(word_lists)
    hashes = _hash_unique(flat, token_hash64) if len(flat) else np.zeros(0, dtype=np.uint64)
    return _vote(hashes, rows, sizes).view(np.int64)


def fingerprint128_batch(word_lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """128-bit SimHash fingerprints as signed (high, low) 64-bit halves."""
    flat, rows, sizes = _flatten(word_lists)
    if len(flat):
        hi, lo = _hash_unique(flat, token_hash128)
    else:
        hi = lo = np.zeros(0, dtype=np.uint64)
    return _vote(hi, rows, sizes).view(np.int64), _vote(lo, rows, sizes).view(np.int64)


@F.pandas_udf(T.LongType())
def _fingerprint64(word_lists: pd.Series) -> pd.Series:
    return pd.Series(fingerprint64_batch(word_lists))


_FP128 = T.StructType(
    [T.StructField("fp_hi", T.LongType(), False), T.StructField("fp_lo", T.LongType(), False)]
)


@F.pandas_udf(_FP128)
def _fingerprint128(word_lists: pd.Series) -> pd.DataFrame:
    hi, lo = fingerprint128_batch(word_lists)
    return pd.DataFrame({"fp_hi": hi, "fp_lo": lo})


@F.pandas_udf(T.LongType())
def _token_hash64(tokens: pd.Series) -> pd.Series:
    values = tokens.fillna("").tolist()
    return pd.Series(token_hash64(values).view(np.int64))


def fingerprint(words: Column) -> Column:
    """64-bit SimHash of an ``array<string>`` column, as a signed bigint."""
    ship_package()
    return _fingerprint64(words)


def fingerprint128(words: Column) -> Column:
    """128-bit SimHash as ``struct<fp_hi bigint, fp_lo bigint>``."""
    ship_package()
    return _fingerprint128(words)


def token_hash(token: Column) -> Column:
    """64-bit token hash of a string column, as a signed bigint."""
    ship_package()
    return _token_hash64(token)


def hamming(a: Column, b: Column) -> Column:
    """Number of differing bits between two bigint fingerprints (JVM, codegen)."""
    return F.bit_count(a.bitwiseXOR(b)).cast("int")
