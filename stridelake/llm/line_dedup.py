"""Fuzzy duplicate lines by MinHash, with DataFrame functions only.

Equal lines collapse first. Each distinct line is cut into all its five-character shingles, and the
least shingle hashes under several keys are its signature. Bands of the signature form buckets,
`link_buckets` proposes pairs, and the exact Jaccard similarity of their shingle sets decides. Nine
in ten band members are alone in their bucket; they are dropped before members are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.buckets import link_buckets
from stridelake.llm.common import likely_in, stage

SIMILAR_PERCENT = 75
SHINGLE = 5
BANDS = 20
BAND_ROWS = 4
#: Lines at the threshold agree on the last four bits of 61 of 80 least hashes, give or take 3.8; four deviations are allowed.
AGREEING = 46


def _shingles(line: Column) -> Column:
    """The distinct shingles of a line; a shorter line is one shingle."""
    found = F.array_distinct(F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHINGLE}}}))"), F.lit(1)))
    return F.when(F.length(line) < SHINGLE, F.array(line)).otherwise(found)


def _similar(left: Column, right: Column, percent: int) -> Column:
    """Whether two lines share `percent` of their shingles. The lambda has each set computed once."""

    def compare(sets: Column) -> Column:
        common = F.size(F.array_intersect(sets["s"], sets["t"]))
        return 100 * common >= percent * (F.size(sets["s"]) + F.size(sets["t"]) - common)

    return F.transform(F.array(F.struct(_shingles(left).alias("s"), _shingles(right).alias("t"))), compare)[0]


def _sketch(signature: Column) -> list[Column]:
    """The last four bits of every least hash, sixteen to a number."""
    parts = [F.shiftleft(signature[k].bitwiseAND(15).cast("long"), 4 * (k % 16)) for k in range(BANDS * BAND_ROWS)]
    return [reduce(Column.bitwiseOR, parts[start : start + 16]) for start in range(0, len(parts), 16)]


def _differing(left: Column, right: Column) -> Column:
    """In how many groups of four bits two numbers differ."""
    bits = left.bitwiseXOR(right)
    bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
    bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
    return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))


def near_duplicate_lines(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group the distinct lines of `docs(doc_id, text)` whose shingle sets are `percent` alike or more.

    Returns one row per distinct line that is not blank: doc_id and line (the first place where it
    occurs, lines counted from 0), copies (how often it occurs), component_doc_id and component_line
    (the first place of any line reachable over links) and kept (true for that line). Null and
    empty texts have no lines. A line in rows without doc_id sorts before all others.
    """
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    place = F.min(F.struct("doc_id", "line")).alias("place")
    distinct = lines.where(F.trim("text") != "").groupBy("text").agg(place, F.count("*").alias("copies"))
    distinct = stage(distinct.withColumn("node", F.monotonically_increasing_id()))

    # Two bytes a character, so a shingle is found without counting characters from the start. The places
    # are computed from the code itself: Spark then encodes a line once and not again for every shingle.
    # Spread by line first: texts take less room than unfinished signatures, which then need no shuffle.
    coded = distinct.select("node", "text").repartition("node").select("node", F.encode("text", "UTF-16BE").alias("code"))
    last = F.greatest(F.length("code") / 2 - SHINGLE, F.lit(0)).cast("int")
    places = coded.select("node", "code", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    hashed = places.select("node", F.hash(F.expr(f"substring(code, 2 * at + 1, {2 * SHINGLE})")).alias("code"))
    # Hashed again under every key: an exclusive or with the key alone would keep most of the order of the codes.
    # Two bytes of each least hash are kept; a band still has eight.
    least = [(F.min(F.hash("code", F.lit(k))).bitwiseAND(0xFFFF) - 0x8000).cast("smallint") for k in range(BANDS * BAND_ROWS)]
    signatures = stage(hashed.groupBy("node").agg(F.array(*least).alias("signature")))
    bands = F.array(*(F.xxhash64(F.lit(b), *(F.col("signature")[b * BAND_ROWS + r] for r in range(BAND_ROWS))) for b in range(BANDS)))
    members = signatures.select(F.explode(bands).alias("bucket"), "node")
    shared = members.groupBy("bucket").count().where("count > 1")
    members = stage(likely_in(members, shared, "bucket"))

    numbers = _sketch(F.col("signature"))
    sketches = signatures.select("node", *(x.alias(f"w{i}") for i, x in enumerate(numbers)))

    def confirm(pairs: DataFrame) -> DataFrame:
        left, right = (sketches.toDF(node, *(f"{node}{i}" for i in range(len(numbers)))) for node in ("a", "b"))
        differing = sum((_differing(F.col(f"a{i}"), F.col(f"b{i}")) for i in range(len(numbers))), F.lit(0))
        agreeing = differing <= BANDS * BAND_ROWS - AGREEING
        likely = stage(pairs.join(left, "a").join(right, "b").where(agreeing).select("a", "b"))
        asked = likely.select(F.explode(F.array("a", "b")).alias("node"))
        texts = stage(likely_in(distinct.select("node", "text"), asked, "node"))
        both = likely.join(texts.toDF("a", "s"), "a").join(texts.toDF("b", "t"), "b")
        return both.where(_similar(F.col("s"), F.col("t"), percent)).select("a", "b")

    linked = link_buckets(members, confirm)
    grouped = distinct.select("node", "place", "copies").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = grouped.groupBy("component").agg(F.min("place").alias("first"))
    return grouped.join(first, "component").select(
        F.col("place.doc_id").alias("doc_id"),
        F.col("place.line").alias("line"),
        "copies",
        F.col("first.doc_id").alias("component_doc_id"),
        F.col("first.line").alias("component_line"),
        F.col("place").eqNullSafe(F.col("first")).alias("kept"),
    )
