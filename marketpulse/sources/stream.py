"""Raw messages of the filtered post stream: posts and one-key notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.json import object_fields, parse_variant

# Notice kinds the stream interleaves with posts; each is a one-key object.
NOTICE_KINDS = ["delete", "limit", "scrub_geo", "warning"]


def _present(variant, path):
    value = F.try_variant_get(variant, path, "variant")
    return value.isNotNull() & ~F.coalesce(F.is_variant_null(value), F.lit(False))


def with_message_kind(messages: DataFrame) -> DataFrame:
    """Adds ``v`` (parsed body) and ``kind`` to raw messages.

    ``malformed`` when the body is not a JSON object; ``status`` for a post
    (non-NULL top-level id and created_at); the notice key for a one-key
    notice; ``unknown`` otherwise.
    """
    parsed = messages.withColumn("v", parse_variant(F.col("body")))
    fields = object_fields(F.col("v"))
    keys = F.map_keys(fields)
    kind = (F.when(fields.isNull(), F.lit("malformed"))
            .when(_present(F.col("v"), "$.id") & _present(F.col("v"), "$.created_at"),
                  F.lit("status"))
            .when((F.size(keys) == 1) & F.get(keys, 0).isin(NOTICE_KINDS), F.get(keys, 0))
            .otherwise(F.lit("unknown")))
    return parsed.withColumn("kind", kind)


def classify_stream_messages(messages: DataFrame) -> DataFrame:
    """msg_no, received_at and kind of every message."""
    return with_message_kind(messages).select("msg_no", "received_at", "kind")


def keep_statuses(messages: DataFrame) -> DataFrame:
    """Post messages only: msg_no, id, created_at, body (unchanged) and received_at.

    Notices, truncated and empty bodies are dropped; a delete notice removes
    nothing.
    """
    kinds = with_message_kind(messages).where(F.col("kind") == "status")
    return kinds.select(
        "msg_no",
        F.try_variant_get("v", "$.id", "bigint").alias("id"),
        F.try_variant_get("v", "$.created_at", "string").alias("created_at"),
        "body", "received_at", "v")


def withdrawn_places(messages: DataFrame) -> DataFrame:
    """user_id and up_to_id of each notice that an author withdrew the places of posts up to that one."""
    kinds = with_message_kind(messages).where(F.col("kind") == "scrub_geo")
    notices = kinds.select(F.try_variant_get("v", "$.scrub_geo.user_id", "bigint").alias("user_id"),
                           F.try_variant_get("v", "$.scrub_geo.up_to_status_id", "bigint").alias("up_to_id"))
    return notices.dropna()


def delete_notices(messages: DataFrame) -> DataFrame:
    """msg_no, received_at and the post id named by each delete notice."""
    kinds = with_message_kind(messages).where(F.col("kind") == "delete")
    return kinds.select(
        "msg_no", "received_at",
        F.try_variant_get("v", "$.delete.status.id", "bigint").alias("id"))
