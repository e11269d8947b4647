"""Telemetry decoding: broker records to per-patient accepted messages, all JVM-side.

A record's value is UTF-8 JSON (NaN and Infinity tokens allowed). It is parsed once into a
VARIANT; the payload shape, patient key, session command and numeric samples are then
read with variant functions, so decoding is a narrow, codegen-friendly projection with
no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.identity import strip_unicode
from stridelake.functions.json_text import computed_once, lone_json

JSON_OPTIONS = {"allowNonNumericNumbers": "true"}

_INT_TEXT = r"^[+-]?[0-9]+$"
# Decimal float text as Python's float() reads it, plus its nan / inf / infinity words.
_FLOAT_TEXT = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$"
_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _is_number_type(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def json_kind(v: Column) -> Column:
    """'object', 'array', 'number', 'string', 'boolean' or 'null' of a parsed variant."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(_is_number_type(t), F.lit("number"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("null"))
    )


def decode_value(value: Column) -> Column:
    """Parse UTF-8 JSON bytes into a VARIANT; null when absent, not UTF-8 or not JSON."""
    text = F.when(F.is_valid_utf8(value), value.cast("string"))
    return lone_json(text, JSON_OPTIONS)


def decode_payload(records: DataFrame) -> DataFrame:
    """(partition, offset, decoded, json_type) per distinct record."""
    d = records.dropDuplicates(["partition", "offset"]).select("partition", "offset", decode_value(F.col("value")).alias("v"))
    return d.select("partition", "offset", F.col("v").isNotNull().alias("decoded"), json_kind(F.col("v")).alias("json_type"))


def _to_long(v: Column) -> Column:
    """A JSON patient id as an integer: integers, numbers truncated toward zero, or digit strings."""
    t = F.schema_of_variant(v)
    as_text = strip_unicode(F.try_variant_get(v, "$", "string"))
    num = F.try_variant_get(v, "$", "double")
    return (
        F.when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, "$", "bigint"))
        .when(_is_number_type(t) & ~F.isnan(num) & (F.abs(num) < F.lit(9.2e18)), num.cast("bigint"))
        .when((t == "STRING") & as_text.rlike(_INT_TEXT), F.regexp_replace(as_text, r"^\+", "").try_cast("bigint"))
    )


def _key_patient(key: Column) -> Column:
    """The patient id in a record's key: an integer, blanks around it ignored."""
    key_text = strip_unicode(F.when(F.is_valid_utf8(key), key.cast("string")))
    return F.when(key_text.rlike(_INT_TEXT), F.regexp_replace(key_text, r"^\+", "").try_cast("bigint"))


def _payload_patient(v: Column) -> Column:
    """The patient_id of an object."""
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    return F.when(is_obj, _to_long(F.try_variant_get(v, "$.patient_id", "variant")))


def resolved_patient(key: Column, v: Column) -> tuple[Column, Column]:
    """(patient_id, source): the trimmed integer key wins, else the object's patient_id."""
    from_key, from_payload = _key_patient(key), _payload_patient(v)
    pid = F.coalesce(from_key, from_payload)
    src = F.when(from_key.isNotNull(), F.lit("key")).when(from_payload.isNotNull(), F.lit("payload"))
    return pid, src


def is_start_command(v: Column) -> Column:
    """True for an object whose 'command' is exactly the string START_SESSION."""
    cmd = F.try_variant_get(v, "$.command", "variant")
    return F.coalesce(
        F.schema_of_variant(v).startswith("OBJECT")
        & (F.schema_of_variant(cmd) == "STRING")
        & (F.try_variant_get(cmd, "$", "string") == F.lit("START_SESSION")),
        F.lit(False),
    )


def raw_sample_list(v: Column) -> Column:
    """The payload's sample list as array<variant>; null when the payload is rejected.

    Object: gyro_z if a list, [gyro_z] if a number or boolean, else []. Bare list: itself.
    Bare number or boolean: [it]. String, null or undecodable: rejected (null).
    """
    t = F.schema_of_variant(v)
    g = F.try_variant_get(v, "$.gyro_z", "variant")
    gt = F.schema_of_variant(g)
    empty = F.array().cast("array<variant>")
    from_obj = (
        F.when(gt.startswith("ARRAY"), F.try_variant_get(g, "$", "array<variant>"))
        .when(_is_number_type(gt) | (gt == "BOOLEAN"), F.array(g))
        .otherwise(empty)
    )
    return (
        F.when(v.isNull(), F.lit(None).cast("array<variant>"))
        .when(t.startswith("OBJECT"), from_obj)
        .when(t.startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
        .when(_is_number_type(t) | (t == "BOOLEAN"), F.array(v))
    )


def _element_to_double(x: Column) -> Column:
    t = F.schema_of_variant(x)
    text = strip_unicode(F.try_variant_get(x, "$", "string"))
    word = F.lower(F.regexp_replace(text, r"^[+-]", ""))
    neg = text.startswith("-")
    from_text = (
        F.when(word == "nan", F.lit(float("nan")))
        .when(word.isin("inf", "infinity"), F.when(neg, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(text.try_cast("double"))
    )
    return (
        F.when(_is_number_type(t), F.try_variant_get(x, "$", "double"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(x, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when((t == "STRING") & text.rlike(_FLOAT_TEXT), from_text)
    )


_NUMERIC_ARRAY = r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))>$"


def coerce_samples(raw: Column) -> tuple[Column, Column]:
    """(samples array<double>, n_dropped): convertible values in order; NaN and infinities kept."""
    converted = F.transform(raw, _element_to_double)
    kept = F.filter(converted, lambda x: x.isNotNull())
    return kept, (F.size(raw) - F.size(kept)).cast("int")


def coerce_payload_samples(v: Column, start: Column) -> Column:
    """struct(samples, n_raw) of a payload, or null when the payload is rejected.

    Fast path: when the sample list is an array whose elements are all numbers (or JSON
    null), the variant is cast to array<double> in one step and nulls are dropped - the same
    result as converting element by element. Mixed arrays take the element-wise rules.
    """
    t = F.schema_of_variant(v)
    g = F.try_variant_get(v, "$.gyro_z", "variant")
    lst = F.when(t.startswith("OBJECT") & F.schema_of_variant(g).startswith("ARRAY"), g).when(t.startswith("ARRAY"), v)
    fast_ok = F.coalesce(F.schema_of_variant(lst).rlike(_NUMERIC_ARRAY), F.lit(False))
    fast = F.try_variant_get(lst, "$", "array<double>")
    raw = raw_sample_list(v)
    slow_kept, _ = coerce_samples(raw)
    empty = F.array().cast("array<double>")
    return (
        F.when(start, F.struct(empty.alias("samples"), F.lit(0).alias("n_raw")))
        .when(fast_ok, F.struct(F.filter(fast, lambda x: x.isNotNull()).alias("samples"), F.size(fast).alias("n_raw")))
        .when(raw.isNotNull(), F.struct(slow_kept.alias("samples"), F.size(raw).alias("n_raw")))
    )


# The common device payload: an object holding only a list of plain decimal numbers. A flat
# character class (no nested repetition, so no deep regex backtracking on long bursts) picks
# candidates; a successful typed parse of the candidate confirms it.
_CLEAN_PAYLOAD = r'^\{"gyro_z":\[[-0-9.,]*\]\}$'
_CLEAN_SCHEMA = "struct<gyro_z: array<double>>"
# A bare list of such numbers is read the same way. Lists with a negative zero are not: a VARIANT has none.
_CLEAN_LIST = r"^\[[-0-9.,]*\]$"
_NEGATIVE_ZERO = r"-[0.]+[,\]]"


def _read_payload(v: Column) -> Column:
    """What a parsed payload holds: its patient, kind, command flag and samples."""
    start = is_start_command(v)
    return F.struct(
        _payload_patient(v).alias("patient_id"), json_kind(v).alias("kind"), start.alias("is_start"),
        coerce_payload_samples(v, start).alias("sampled"),
    )


def _payloads(records: DataFrame) -> DataFrame:
    """Records with `_fast`, the samples of a payload in the common clean form, or else `_r`, what the payload holds."""
    text = F.when(F.is_valid_utf8(F.col("value")), F.col("value").cast("string"))
    base = records.select("partition", "offset", "timestamp", "key", text.alias("_t"))
    bare = F.col("_t").startswith("[") & F.col("_t").rlike(_CLEAN_LIST) & ~F.col("_t").rlike(_NEGATIVE_ZERO)
    clean = F.when(F.col("_t").rlike(_CLEAN_PAYLOAD), F.col("_t")).when(bare, F.concat(F.lit('{"gyro_z":'), "_t", F.lit("}")))
    fast = F.from_json(clean, _CLEAN_SCHEMA)["gyro_z"]
    base = base.select("partition", "offset", "timestamp", "key", "_t", fast.alias("_fast"))
    read = F.when(F.col("_fast").isNull(), computed_once(lone_json(F.col("_t"), JSON_OPTIONS), _read_payload))
    return base.select("partition", "offset", "timestamp", "key", "_fast", read.alias("_r"))


def _samples() -> list[Column]:
    """Samples and the number of dropped values of `_payloads`."""
    dropped = F.coalesce(F.col("_r.sampled.n_raw") - F.size("_r.sampled.samples"), F.lit(0)).cast("int")
    return [
        F.coalesce(F.col("_fast"), F.col("_r.sampled.samples"), F.array().cast("array<double>")).alias("samples"),
        F.when(F.col("_fast").isNotNull(), F.lit(0)).otherwise(dropped).alias("n_dropped"),
    ]


def parse_records(records: DataFrame) -> DataFrame:
    """Decode every record (no de-duplication): patient, command flag, samples and a reject reason.

    Records in the common clean form ({"gyro_z":[numbers]}) are recognised by a regular
    expression and parsed straight into array<double>; only the others are parsed into a
    VARIANT, once, and read by shape, which gives the same result at several times the cost.
    """
    base = _payloads(records)
    clean, kind = F.col("_fast").isNotNull(), F.col("_r.kind")
    from_key, from_payload = _key_patient(F.col("key")), F.col("_r.patient_id")
    pid = F.coalesce(from_key, from_payload)
    src = F.when(from_key.isNotNull(), F.lit("key")).when(from_payload.isNotNull(), F.lit("payload"))
    reason = (
        F.when(~clean & kind.isNull(), F.lit("undecodable"))
        .when(pid.isNull(), F.lit("no_patient"))
        .when(kind.isin("string", "null"), F.lit("bad_payload"))
    )
    return base.select(
        "partition", "offset", "timestamp", pid.alias("patient_id"), src.alias("key_source"),
        F.coalesce(F.col("_r.is_start"), F.lit(False)).alias("is_start"), *_samples(), reason.alias("reject_reason"),
    )


def telemetry_ingest(records: DataFrame) -> DataFrame:
    """Accepted messages, one per distinct (partition, offset)."""
    p = parse_records(records.dropDuplicates(["partition", "offset"]))
    return p.filter(F.col("reject_reason").isNull()).select("partition", "offset", "timestamp", "patient_id", "is_start", "samples")


def quarantine(records: DataFrame) -> DataFrame:
    """Rejected records with their reason, one per distinct (partition, offset)."""
    p = parse_records(records.dropDuplicates(["partition", "offset"]))
    return p.filter(F.col("reject_reason").isNotNull()).select("partition", "offset", "timestamp", "reject_reason")


def patient_key(records: DataFrame) -> DataFrame:
    """(partition, offset, patient_id, source) for every distinct record whose patient resolves."""
    d = records.dropDuplicates(["partition", "offset"]).select("partition", "offset", "key", decode_value(F.col("value")).alias("v"))
    pid, src = resolved_patient(F.col("key"), F.col("v"))
    return d.select("partition", "offset", pid.alias("patient_id"), src.alias("source")).filter(F.col("patient_id").isNotNull())


def session_commands(records: DataFrame) -> DataFrame:
    """Records carrying START_SESSION whose patient resolves."""
    d = records.dropDuplicates(["partition", "offset"]).select("partition", "offset", "timestamp", "key", decode_value(F.col("value")).alias("v"))
    pid, _ = resolved_patient(F.col("key"), F.col("v"))
    return d.filter(is_start_command(F.col("v"))).select("partition", "offset", pid.alias("patient_id"), "timestamp").filter(
        F.col("patient_id").isNotNull()
    )


def payload_samples(records: DataFrame) -> DataFrame:
    """Raw sample values as JSON texts per decoded record; strings and null are rejected."""
    d = records.dropDuplicates(["partition", "offset"]).select("partition", "offset", decode_value(F.col("value")).alias("v"))
    d = d.filter(F.col("v").isNotNull())
    raw = F.when(is_start_command(F.col("v")), F.array().cast("array<variant>")).otherwise(raw_sample_list(F.col("v")))
    return d.select(
        "partition", "offset", raw.isNull().alias("rejected"), F.transform(raw, lambda x: F.to_json(x)).alias("raw_values")
    )


def coerced_samples(records: DataFrame) -> DataFrame:
    """Numeric samples and the count of dropped values for every non-rejected payload."""
    d = _payloads(records.dropDuplicates(["partition", "offset"]))
    d = d.withColumn("_fast", F.transform("_fast", lambda x: x + F.lit(0.0)))  # a written -0.0 is plain zero here
    taken = F.monotonically_increasing_id().alias("_row")  # keeps the filter behind the parse, which it would repeat
    d = d.select("partition", "offset", *_samples(), (F.col("_fast").isNotNull() | F.col("_r.sampled").isNotNull()).alias("_taken"), taken)
    return d.where((F.col("_row") >= 0) & F.col("_taken")).select("partition", "offset", "samples", "n_dropped")
