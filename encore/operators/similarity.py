"""Set-similarity join: pairs of texts that share most of their three-character pieces.

Comparing all pairs is out of the question, and is not needed.  Of ``a`` and ``b`` pieces, a
similarity of ``t`` takes ``t / (1 + t) * (a + b)`` common ones.  Sort every text's pieces from the
rarest up: the first common piece must have that many left behind it in both texts, so it stands
near the start of both.  Texts meet on those pieces alone, with sizes that allow the similarity.

On large tables even rare pieces bring many texts together.  Each text therefore has a small bitmap of its
pieces.  Two bitmaps never differ in more bits than the texts differ in pieces, so most pairs are
dismissed by counting bits, and only the rest are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import materialize

PIECE = 3
#: 64-bit words in the bitmap of a text.
WORDS = 2
#: Sizes within a band are at most a tenth apart.
BAND = 0.1


def plain(*parts: Column) -> Column:
    """The non-NULL parts in lower case, with single spaces between words."""
    return F.trim(F.regexp_replace(F.lower(F.concat_ws(" ", *parts)), " +", " "))


def pieces(text: Column) -> Column:
    """The distinct runs of three characters of a text."""
    starts = F.sequence(F.lit(1), F.length(text) - PIECE + 1)
    return F.when(F.length(text) >= PIECE, F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(PIECE)))))


def similar_texts(left: DataFrame, right: DataFrame, text: str, least: float) -> DataFrame:
    """Pairs (Left, Right, Similarity) of distinct texts of both sides that are similar enough.

    Similarity is the number of shared pieces by the number of pieces of either.  Texts shorter
    than a piece match nothing.  Repeated texts are compared once, however many rows hold them.
    """
    texts = materialize(
        left.select(F.lit(0).alias("side"), F.col(text).alias("text")).distinct()
        .unionByName(right.select(F.lit(1).alias("side"), F.col(text).alias("text")).distinct())
        .withColumn("pieces", pieces(F.col("text"))).where("pieces is not null")
        .withColumn("id", F.monotonically_increasing_id())
    )
    found = texts.select("side", "id", F.explode("pieces").alias("piece"))
    counts = found.groupBy("piece").agg(F.count(F.lit(1)).alias("count"))
    bit = F.pmod(F.xxhash64("piece"), F.lit(64 * WORDS)).cast("int")
    bits = [
        F.coalesce(F.bit_or(F.when(F.floor(bit / 64) == w, F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64))), F.lit(0).cast("long")).alias(f"bits{w}")
        for w in range(WORDS)
    ]
    # A hair more than needed, so that rounding never loses a pair.
    rare = F.expr(f"slice(pieces, 1, n - cast(ceil({least} * n - 1e-9) as int) + 1)")
    ranked = materialize(
        found.join(counts, "piece").groupBy("side", "id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "piece")))["piece"].alias("pieces"), F.count(F.lit(1)).cast("int").alias("n"), *bits)
        .withColumn("rare", rare).drop("pieces")
    )

    def side(number: int, rows: DataFrame) -> DataFrame:
        name = "lr"[number]
        return rows.select("band", F.posexplode("rare").alias("at", "piece"), "*").select(
            "band", "piece", *[F.col(c).alias(f"{name}_{c}") for c in ("id", "n", "at", *[f"bits{w}" for w in range(WORDS)])]
        )

    # The left texts go to every band of sizes that allows the similarity, with as few pieces as its sizes ask for.
    # "D" marks a double: counting with decimals takes many times as long.
    ratio, share, band = f"{max(least, 1e-9)}D", f"{least / (1 + least)}D", f"{BAND}D"
    bands = F.expr(f"explode(sequence(cast(floor(ln({ratio} * n - 1e-10) / {band}) as int), cast(floor(ln(n / {ratio} + 1e-9) / {band}) as int)))")
    sent = F.expr(f"slice(rare, 1, greatest(0, cast(floor(n - {share} * (n + exp(band * {band})) + 1e-6) as int) + 1))")
    lefts = side(0, ranked.where("side = 0").select("*", bands.alias("band")).withColumn("rare", sent))
    rights = side(1, ranked.where("side = 1").withColumn("band", F.expr(f"cast(floor(ln(n) / {band}) as int)")))
    common = f"({share} * (l_n + r_n) - 1e-6D)"
    differing = " + ".join(f"bit_count(l_bits{w} ^ r_bits{w})" for w in range(WORDS))
    likely = (
        lefts.hint("shuffle_hash").join(rights, ["band", "piece"])
        .where(f"{differing} <= l_n + r_n - 2 * {common} and l_n - l_at >= {common} and r_n - r_at >= {common}")
        .select("l_id", "r_id").distinct()
    )
    whole = lambda name, column: texts.select(F.col("id").alias(f"{name}_id"), F.col("text").alias(column), F.col("pieces").alias(name))
    shared = F.size(F.array_intersect("l", "r"))
    return (
        likely.join(whole("l", "Left"), "l_id").join(whole("r", "Right"), "r_id")
        .select("Left", "Right", (shared / (F.size("l") + F.size("r") - shared)).alias("Similarity"))
        .where(F.col("Similarity") >= least)
    )
