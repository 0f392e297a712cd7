"""Document fingerprints based on a homomorphic multiset hash, using only built-in Spark functions.

Each paragraph (a non-empty line) is hashed to a vector of 128 lanes. A text's fingerprint is the
sum of its paragraph vectors modulo 2**32. Texts with the same multiset of paragraphs therefore have
the same fingerprint regardless of order, and a stored fingerprint can be updated incrementally from
just the inserted and deleted paragraphs.

Each lane holds one of 256 signed values, scaled by the square root of the paragraph length. This
also makes the sum a random projection, so the angle between two fingerprints estimates how much
text they share. The hash resists accidental collisions, but not adversarial ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_LANES = 128
LANE_BITS = 32
_HEX_DIGITS = LANE_BITS // 4


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column computed from each document's full text, without a shuffle.

    Null or empty text maps to the zero vector. Every row is kept regardless of its id, so
    duplicates are preserved and empty input returns no rows. An existing `fingerprint` column is
    overwritten.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint(text: Column) -> Column:
    """Return the fingerprint of a text as an array of signed 32-bit lane values."""
    return insert_paragraphs(F.array_repeat(F.lit(0).cast("bigint"), NUM_LANES), text)


def insert_paragraphs(lanes: Column, text: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of `text` at any position."""
    return _add_paragraphs(lanes, text, 1)


def delete_paragraphs(lanes: Column, text: Column) -> Column:
    """Return the fingerprint after deleting the paragraphs of `text`."""
    return _add_paragraphs(lanes, text, -1)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two fingerprints, clamped to [0, 1].

    This estimates the fraction of text in shared paragraphs. It is 1 for equal fingerprints, 0
    between an empty and a non-empty text, and otherwise has a standard error of at most 0.09.
    """
    cosine = F.try_divide(
        _dot(left, right), F.sqrt(_dot(left, left) * _dot(right, right))
    )
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """Serialize a fingerprint as a lowercase hex string with eight digits per lane."""
    mask = 2**LANE_BITS - 1
    digits = F.transform(
        lanes, lambda lane: F.lpad(F.hex(lane.bitwiseAND(mask)), _HEX_DIGITS, "0")
    )
    return F.lower(F.array_join(digits, ""))


def from_hex(hex_string: Column) -> Column:
    """Parse a fingerprint serialized by `to_hex`."""
    lanes = F.regexp_extract_all(hex_string, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(
        lanes, lambda lane: _wrap_to_int32(F.conv(lane, 16, 10).cast("bigint"))
    )


def _add_paragraphs(lanes: Column, text: Column, sign: int) -> Column:
    def hash_paragraph(paragraph: Column) -> Column:
        # An odd scale is invertible modulo a power of two, so scaling loses no information.
        scale = F.floor(F.sqrt(F.octet_length(paragraph))).bitwiseOR(1) * sign
        return F.struct(F.unhex(F.md5(paragraph)).alias("digest"), scale.alias("scale"))

    def accumulate(acc: Column, paragraph: Column) -> Column:
        def hash_lane(lane: Column) -> Column:
            return F.shiftright(F.xxhash64(lane, paragraph["digest"]), 55).bitwiseOR(1)

        return F.transform(
            acc, lambda total, lane: total + paragraph["scale"] * hash_lane(lane)
        )

    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    return F.transform(
        F.aggregate(F.transform(paragraphs, hash_paragraph), lanes, accumulate),
        _wrap_to_int32,
    )


def _wrap_to_int32(total: Column) -> Column:
    return F.shiftright(F.shiftleft(total, 64 - LANE_BITS), 64 - LANE_BITS)


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
