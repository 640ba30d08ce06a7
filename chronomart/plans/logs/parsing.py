"""Reading a raw log line: its clean values, or the reason why it has none."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.json_text import is_json_object
from chronomart.functions.text import match_label
from chronomart.functions.times import timestamp_ntz_literal

ACTIONS = ("login", "purchase", "run")

# Numbers are declared as text, because the shop sends them both quoted and bare.
MESSAGE_SCHEMA = "ACT string, TS string, QTY string, ctx map<string, string>"

# The accepted spellings of a time and of a quantity.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"
_INTEGER_PATTERN = r"\A-?\d{1,18}\z"


def with_parsed_message(logs: DataFrame) -> DataFrame:
    """Add ``message``: the parsed ``msg``, or null unless that is one well-formed JSON object."""
    text = F.col("msg")
    return logs.withColumn(
        "message", F.when(is_json_object(text), F.from_json(text, MESSAGE_SCHEMA))
    )


def parse_lines(logs: DataFrame) -> DataFrame:
    """Every line under clear column names, with ``reason``: the first check that it fails, if any.

    Only a rejected line keeps its raw ``msg``.
    """
    message = F.col("message")
    lines = with_parsed_message(logs).select(
        "rec_id",
        "src_host",
        "msg",
        F.col("txn_id").alias("action_id"),
        F.col("uid").alias("user_id"),
        match_label(message["ACT"], ACTIONS).alias("action"),
        _parse_timestamp(message["TS"]).alias("occurred_at"),
        F.col("rcv_ts").alias("received_at"),
        F.when(
            message["QTY"].rlike(_INTEGER_PATTERN), message["QTY"].try_cast("bigint")
        ).alias("quantity"),
        message["ctx"]["dev"].alias("device"),
        message.isNull().alias("is_malformed"),
    )
    reason = (
        F.when(F.col("is_malformed"), "malformed")
        .when(F.col("action_id").isNull(), "missing_id")
        .when(F.col("user_id").isNull(), "missing_user")
        .when(F.col("action").isNull(), "bad_action")
        .when(F.col("occurred_at").isNull(), "bad_time")
    )
    # As the output of a generator, the reason is not inlined into later filters, each of which
    # would parse the message again.
    judged = lines.withColumn("reason", F.explode(F.array(reason))).drop("is_malformed")
    return judged.withColumn("msg", F.when(F.col("reason").isNotNull(), F.col("msg")))


def _parse_timestamp(text: Column) -> Column:
    from_epoch = timestamp_ntz_literal(date(1970, 1, 1)) + text.try_cast(
        "bigint"
    ) * F.expr("INTERVAL '0.001' SECOND")
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")).when(
        text.rlike(_EPOCH_MILLIS_PATTERN), from_epoch
    )
