"""Strict validation of ingest bodies against the 11-field post contract.

A body is accepted only when it is one JSON object that holds every contract
field under its exact (case-sensitive) name, none of them JSON null, with the
text fields as JSON strings and ``index`` / ``downloaded`` as JSON integers
or as strings of an optional sign and digits, within 64-bit range. Other
members are dropped.

Rejected bodies carry every reason, in contract order: ``malformed`` (not
one JSON object) or any of ``missing:<field>``, ``null:<field>`` and
``type:<field>``.

Each field is parsed into a VARIANT so its JSON type can be checked without
losing the value; the work is a per-row projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.payload import parse_payload_struct
from postflow.schemas import CONTRACT_FIELDS, INTEGER_FIELDS

_VARIANT_CONTRACT = T.StructType([T.StructField(f, T.VariantType()) for f in CONTRACT_FIELDS])

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _field_check(member: Column, field: str) -> tuple[Column, Column]:
    """(reason or NULL, typed value or NULL) for one contract member."""
    kind = F.schema_of_variant(member)
    if field in INTEGER_FIELDS:
        as_text = F.variant_get(member, "$", "string")
        value = F.when(kind == "BIGINT", F.variant_get(member, "$", "bigint")).when(
            (kind == "STRING") & as_text.rlike(_INTEGER_TEXT), as_text.try_cast("bigint")
        )
        ok = value.isNotNull()
    else:
        value = F.when(kind == "STRING", F.variant_get(member, "$", "string"))
        ok = kind == "STRING"
    reason = (
        F.when(member.isNull(), F.lit(f"missing:{field}"))
        .when(kind == "VOID", F.lit(f"null:{field}"))
        .when(~ok, F.lit(f"type:{field}"))
    )
    return reason, value


def validate_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``accepted``, ``errors`` and the 11 typed contract values to ``df``.

    Values are NULL unless the body is accepted.
    """
    checked = df.withColumn("_members", parse_payload_struct(F.col(body), _VARIANT_CONTRACT))
    reasons, values = [], {}
    for f in CONTRACT_FIELDS:
        reason, value = _field_check(F.col("_members").getField(f), f)
        reasons.append(reason)
        values[f] = value
    errors = F.when(
        F.col("_members").isNotNull(), F.filter(F.array(*reasons), lambda r: r.isNotNull())
    ).otherwise(F.array(F.lit("malformed")))
    checked = checked.withColumn("errors", errors).withColumn(
        "accepted", F.size("errors") == 0
    )
    out = checked.withColumns(
        {f: F.when(F.col("accepted"), v) for f, v in values.items()}
    )
    return out.drop("_members")


def distinct_requests(requests: DataFrame, columns=("request_id", "body")) -> DataFrame:
    """One row per ``request_id``: the log repeats identical lines.

    Only the needed columns are carried into the shuffle; partial
    aggregation drops most repeats before it.
    """
    return requests.select(*columns).dropDuplicates(["request_id"])


def accepted_records(validated: DataFrame, keep=("request_id",)) -> DataFrame:
    """Accepted requests with their 11 typed values."""
    return validated.where("accepted").select(*keep, *CONTRACT_FIELDS)


def rejected_records(validated: DataFrame, keep=("request_id", "body")) -> DataFrame:
    """Rejected requests with their body and reasons."""
    return validated.where(~F.col("accepted")).select(*keep, "errors")
