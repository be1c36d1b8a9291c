"""Fingerprints of turn sequences that can be combined without the original text.

A fingerprint is a struct of the sequence's ``length``, its ``n_words`` and several polynomial hashes,
each the sum of the turn hashes times powers of a base, modulo a prime. Fingerprints form a monoid:
the fingerprint of a concatenation is the product of its parts' fingerprints. They also support
cancellation, so a prefix can be replaced in constant time regardless of the suffix length.
"""

import random
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HashMonoid:
    """A seeded set of polynomial hashes. ``prime`` is below 2^31 so products and long sums fit in 64 bits."""

    seed: int = 0
    n_hashes: int = 3
    prime: int = 2**31 - 1

    def hashes(self, *content: Column) -> list[Column]:
        """Compute the hashes of a single turn."""
        salts = (F.lit(f"{self.seed} {name}") for name in self._bases())
        return [
            F.pmod(F.xxhash64(salt, *content), F.lit(self.prime)).cast("int")
            for salt in salts
        ]

    def hashes_in(self, fingerprint: Column) -> list[Column]:
        """Extract the hash fields of a fingerprint."""
        return [fingerprint[name] for name in self._bases()]

    def identity(self) -> Column:
        """Return the fingerprint of the empty sequence."""
        return self._element(F.lit(0), F.lit(0), [F.lit(0)] * self.n_hashes)

    def of_turn(self, n_words: Column, *content: Column) -> Column:
        """Return the fingerprint of a single turn."""
        return self._element(F.lit(1), n_words, self.hashes(*content))

    def product(self, prefix: Column, suffix: Column) -> Column:
        """Return the fingerprint of the concatenation of two sequences."""
        shifted = self._moved(suffix, prefix["length"])
        hashes = (left + right for left, right in zip(self.hashes_in(prefix), shifted))
        return self._element(
            prefix["length"] + suffix["length"],
            prefix["n_words"] + suffix["n_words"],
            hashes,
        )

    def quotient(self, combined: Column, suffix: Column) -> Column:
        """Return the fingerprint whose product with ``suffix`` is ``combined``. Its length may be negative."""
        length = combined["length"] - suffix["length"]
        hashes = (
            left - right
            for left, right in zip(
                self.hashes_in(combined), self._moved(suffix, length)
            )
        )
        return self._element(length, combined["n_words"] - suffix["n_words"], hashes)

    def with_running_product(
        self, df: DataFrame, output_col: str, factor: Column, window: WindowSpec
    ) -> DataFrame:
        """Add the running product of ``factor`` over ``window``, including the current row."""
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        with_length = df.withColumn(
            "_length", F.sum(factor["length"]).over(running_window)
        )
        hashes = (
            F.sum(term).over(running_window)
            for term in self._moved(factor, F.col("_length") - factor["length"])
        )
        product = self._element(
            F.col("_length"), F.sum(factor["n_words"]).over(running_window), hashes
        )
        return with_length.withColumn(output_col, product).drop("_length")

    def _bases(self) -> dict[str, int]:
        rng = random.Random(self.seed)
        return {f"hash{i}": rng.randrange(2, self.prime) for i in range(self.n_hashes)}

    def _element(
        self, length: Column, n_words: Column, hashes: Iterable[Column]
    ) -> Column:
        reduced = (
            F.pmod(value, F.lit(self.prime)).cast("int").alias(name)
            for value, name in zip(hashes, self._bases())
        )
        return F.struct(
            length.cast("long").alias("length"),
            n_words.cast("long").alias("n_words"),
            *reduced,
        )

    def _moved(self, fingerprint: Column, offset: Column) -> list[Column]:
        """Shift the hashes by ``offset`` positions, multiplying each by ``base ** offset`` modulo the prime."""
        exponent = F.pmod(offset, F.lit(self.prime - 1))
        bits = F.sequence(F.length(F.bin(exponent)) - 1, F.lit(0))

        def mod_pow(base: int) -> Column:
            def square_and_multiply(acc: Column, bit: Column) -> Column:
                return (
                    acc
                    * acc
                    % self.prime
                    * (F.getbit(exponent, bit) * (base - 1) + 1)
                    % self.prime
                )

            return F.aggregate(bits, F.lit(1).cast("long"), square_and_multiply)

        return [
            mod_pow(base) * fingerprint[name] % self.prime
            for name, base in self._bases().items()
        ]
