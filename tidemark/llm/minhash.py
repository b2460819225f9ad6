"""Document fingerprints by one-permutation MinHash.

Each shingle of a text is hashed once.  The top bits of the hash name a bin, and each
bin keeps its smallest hash.  Bins that stayed empty borrow the value of another
bin, picked at random for each empty bin alike in all documents (optimal
densification), and the low-order ``bits`` bits of every value are packed into 64-bit
numbers.  Equal bins estimate the Jaccard likeness of the shingle sets, less the
share that such short values have in common by chance.

Everything runs as built-in Spark expressions inside one row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 256
BITS = 4
SHINGLE_WORDS = 5
PROBES = 4
BLANKS = " \t\n\r\x0b\x0c"


def add_fingerprint(df: DataFrame, text_col: str, out: str, bins: int = BINS, bits: int = BITS,
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with the packed fingerprint (``array<bigint>``) of ``text_col`` as ``out``.

    Words are runs of characters other than ASCII white space, in lower case.  A text of
    fewer than ``words`` words counts as one shingle; so does an empty one, and a null
    text counts as empty.  ``bins`` and ``bits`` are powers of two, ``bits`` at most 32.
    """
    low = 64 - (bins.bit_length() - 1)  # bits of a hash below those that name its bin
    top = (1 << low) - 1

    def bin_of(value: Column) -> Column:
        return F.shiftright(value, low)

    text = F.btrim(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(BLANKS))
    row = F.struct(*[f"`{c}`" for c in df.columns if c != out]).alias("_row")
    rows = df.select(row, F.split(text, f"[{BLANKS}]+").alias("_words"))
    first_words = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - (words - 1), F.lit(1)))
    hashes = F.transform(first_words, lambda w, i: F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, words)]))
    # The largest value of each bin joins in, so after sorting every bin has a first value.
    ends = F.transform(F.sequence(F.lit(-bins // 2), F.lit(bins // 2 - 1)),
                       lambda b: F.shiftleft(b.cast("long"), low).bitwiseOR(F.lit(top)))
    rows = rows.select("_row", F.sort_array(F.concat(hashes, ends)).alias("_sorted"))
    smallest = F.filter("_sorted", lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("_sorted", i - 1))))
    rows = rows.select("_row", smallest.alias("_bins"))
    value = F.transform("_bins", lambda h: F.when(h.bitwiseAND(F.lit(top)) != top, h))
    rows = rows.select("_row", value.alias("_bins"), F.filter("_bins", lambda h: h.bitwiseAND(F.lit(top)) != top).alias("_full"))

    def borrowed(i: Column) -> Column:
        tries = [F.get("_bins", F.pmod(F.xxhash64(i, F.lit(k)), F.lit(bins)).cast("int")) for k in range(PROBES)]
        nearest = F.array_min(F.transform("_full", lambda h: F.struct(F.xxhash64(i, bin_of(h)).alias("order"), h.alias("h"))))
        # mixed with the bin, or the few values of a short text would agree by chance all together
        return F.xxhash64(F.coalesce(*tries, nearest["h"]), i)

    digits = F.transform("_bins", lambda h, i: F.coalesce(h, borrowed(i)).bitwiseAND(F.lit((1 << bits) - 1)))
    rows = rows.select("_row", digits.alias("_digits"))
    each = 64 // bits
    # One expression per number, not a lambda: inside one, the digits would be computed anew each time.
    packed = F.array(*[F.aggregate(F.slice("_digits", k + 1, each), F.lit(0).cast("long"),
                                   lambda acc, digit: F.shiftleft(acc, bits).bitwiseOR(digit))
                       for k in range(0, max(bins, each), each)])
    return rows.select("_row.*", packed.alias(out))


def likeness(a: str, b: str, bins: int = BINS, bits: int = BITS) -> Column:
    """Estimated Jaccard likeness (0 to 1) of the texts behind two fingerprints."""
    ones = sum(1 << i for i in range(0, min(64, bins * bits), bits))
    ones -= (ones >> 63) << 64

    def different(x: Column, y: Column) -> Column:
        z, reach = x.bitwiseXOR(y), 1
        while reach < bits:  # gather each value's differing bits in its lowest one
            z, reach = z.bitwiseOR(F.shiftrightunsigned(z, reach)), reach * 2
        return F.bit_count(z.bitwiseAND(F.lit(ones)))

    unlike = F.aggregate(F.zip_with(a, b, different), F.lit(0), lambda acc, n: acc + n)
    chance = 2.0**-bits
    return F.greatest(F.lit(0.0), (1 - unlike / bins - chance) / (1 - chance))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as lower-case hexadecimal digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
