"""Check fingerprint products and quotients against Python's built-in modular exponentiation."""

from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted_rows
from tidings.llm.fingerprints import HashMonoid


def test_product_and_quotient_handle_any_prefix_length(spark):
    monoid = HashMonoid(seed=3, n_hashes=1)
    (base,) = monoid._bases().values()
    lengths = [
        -(2**33),
        -1,
        0,
        1,
        255,
        256,
        65_535,
        65_536,
        2**24 + 5,
        monoid.prime - 2,
        monoid.prime,
        2**40,
    ]

    def make_fingerprint(length, value):
        return F.struct(
            length.alias("length"),
            F.lit(0).alias("n_words"),
            F.lit(value).alias("hash0"),
        )

    prefix = make_fingerprint(F.col("n"), 11)
    suffix = make_fingerprint(F.lit(2), monoid.prime - 1)
    products = make_df(spark, [(n,) for n in lengths], "n bigint").withColumn(
        "whole", monoid.product(prefix, suffix)
    )
    actual = products.select(
        "n",
        "whole.hash0",
        monoid.quotient(F.col("whole"), suffix)["hash0"].alias("rest"),
    )
    assert collect_sorted_rows(actual) == [
        (n, (11 - pow(base, n, monoid.prime)) % monoid.prime, 11) for n in lengths
    ]
