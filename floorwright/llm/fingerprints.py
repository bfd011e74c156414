"""A homomorphic hash of a text's paragraph multiset, implemented with built-in Spark functions.

Each paragraph is hashed to a vector of `LANES` integers, and a fingerprint is the sum of those vectors modulo 2**16, as
in Bellare and Micciancio, "A new paradigm for collision-free hashing" (1997). Fingerprints are therefore independent of
paragraph order and can be updated incrementally for inserts and deletes, without reading the rest of the text.

The vector entries are small and zero-centred, so the sum is also a random projection of the paragraph counts, which
`estimate_cosine_similarity` relies on. The hash resists accidental collisions but not adversarial ones, and the
contribution of a paragraph that occurs 65,536 times wraps around to zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorwright.functions.arrays import bind
from floorwright.llm.columns import WORD_PATTERN, pack_rows, unpack_rows

LANES = 256

_MODULUS = 1 << 16
_ENTRY_BITS = 4
_ENTRIES_PER_HASH = 64 // _ENTRY_BITS


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column. Rows are hashed independently, so duplicate rows get the same fingerprint."""
    return unpack_rows(
        pack_rows(docs, fingerprint=fingerprint(F.col("text"))), "fingerprint"
    )


def fingerprint(text: Column) -> Column:
    """Hash a text's paragraphs (non-blank lines) to an array of `LANES` integers, all zeros for null or blank text."""
    paragraphs = F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: line.rlike(WORD_PATTERN),
    )

    def sum_lanes(hashes: Column) -> Column:
        return F.array(
            *(
                _sum_lane(hashes, _ENTRY_BITS * entry)
                for entry in range(_ENTRIES_PER_HASH)
            )
        )

    def combine_digests(digests: Column) -> Column:
        def compute_lane_group(seed: Column) -> Column:
            return bind(
                F.transform(digests, lambda digest: F.xxhash64(seed, digest)), sum_lanes
            )

        return F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.lit(LANES // _ENTRIES_PER_HASH)),
                compute_lane_group,
            )
        )

    return bind(
        F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 256)),
        combine_digests,
    )


def add_paragraphs(base: Column, paragraphs: Column) -> Column:
    """Add the paragraphs in the text column ``paragraphs`` to the ``base`` fingerprint."""
    return F.zip_with(
        base,
        fingerprint(paragraphs),
        lambda lane, added: F.pmod(lane + added, _MODULUS),
    )


def remove_paragraphs(base: Column, paragraphs: Column) -> Column:
    """Subtract the paragraphs in the text column ``paragraphs`` from the ``base`` fingerprint."""
    return F.zip_with(
        base,
        fingerprint(paragraphs),
        lambda lane, removed: F.pmod(lane - removed, _MODULUS),
    )


def estimate_cosine_similarity(first: Column, second: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts from their fingerprints.

    The result is in [0, 1] and accurate to about 0.06. Identical fingerprints score 1, including those of two blank
    texts. A blank text scores 0 against any non-blank text.
    """

    def dot(left: Column, right: Column) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda a, b: a * b),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    def cosine(left: Column, right: Column) -> Column:
        return F.try_divide(
            dot(left, right), F.sqrt(dot(left, left) * dot(right, right))
        )

    estimate = bind(
        _to_signed_lanes(first),
        lambda left: bind(_to_signed_lanes(second), lambda right: cosine(left, right)),
    )
    return F.when(first == second, 1.0).otherwise(
        F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a hexadecimal string with four digits per lane."""
    return F.lower(
        F.array_join(F.transform(lanes, lambda lane: F.lpad(F.hex(lane), 4, "0")), "")
    )


def _sum_lane(hashes: Column, shift: int) -> Column:
    """Sum one lane over all paragraphs. Each entry is an odd integer from -15 to 15, derived from four hash bits."""
    mask = (1 << _ENTRY_BITS) - 1
    return F.aggregate(
        hashes,
        F.lit(0).cast("long"),
        lambda acc, x: acc + F.shiftright(x, shift).bitwiseAND(mask),
        lambda acc: F.pmod(2 * acc - F.size(hashes).cast("long") * mask, _MODULUS).cast(
            "int"
        ),
    )


def _to_signed_lanes(lanes: Column) -> Column:
    return F.transform(
        lanes,
        lambda lane: F.when(lane < _MODULUS // 2, lane)
        .otherwise(lane - _MODULUS)
        .cast("double"),
    )
