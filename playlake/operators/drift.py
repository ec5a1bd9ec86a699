"""Detect schema drift in client payloads: unknown fields, validation errors and edge/lake mismatches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import clock, json_text
from playlake.operators import parsing, payloads, validation
from playlake.schema import FIELDS, JSON_NAMES


def profile_payload_fields(requests_df: DataFrame) -> DataFrame:
    """Profile top-level field names and JSON types in bodies that are a single JSON object, valid event or not.

    All canonical bodies have the same eight fields, so they are aggregated under a single null
    placeholder, which is then expanded into those eight fields.
    """
    objects_df = payloads.with_members(
        payloads.opened(requests_df, "body"), where=payloads.is_only_object()
    )
    observed_fields = F.transform(
        payloads.MEMBERS,
        lambda member: _field_type_struct(
            member["name"], json_text.type_of(json_text.to_token(member["text"]))
        ),
    )
    canonical_fields = [
        _field_type_struct(
            F.lit(field.json_name), F.lit("number" if field.is_counter else "string")
        )
        for field in FIELDS
    ]
    agg_exprs = [
        F.sum("request_count").alias("request_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    return (
        objects_df.select(
            payloads.IS_CANONICAL,
            "received_at",
            F.explode_outer(observed_fields).alias("field"),
        )
        .filter(F.col(payloads.IS_CANONICAL) | F.isnotnull("field"))
        .selectExpr(
            "field",
            "1 AS request_count",
            "received_at AS first_seen",
            "received_at AS last_seen",
        )
        .groupBy("field")
        .agg(*agg_exprs)
        .select(
            "*",
            F.inline(
                F.when(F.isnull("field"), F.array(*canonical_fields)).otherwise(
                    F.array("field")
                )
            ),
        )
        .groupBy(
            "field_name",
            "json_type",
            F.col("field_name").isin(*JSON_NAMES).alias("in_schema"),
        )
        .agg(*agg_exprs)
    )


def count_rejections(requests_df: DataFrame) -> DataFrame:
    """Count rejected requests by UTC day and reason, to show when a faulty client appeared."""
    return (
        validation.validate_requests(requests_df)
        .withColumn("reason", F.explode(F.split("reasons", ",")))
        .groupBy(clock.utc_date("received_at").alias("received_date"), "reason")
        .agg(
            F.count("*").alias("request_count"),
            F.min("request_id").alias("first_request_id"),
        )
    )


def compare_validation_results(requests_df: DataFrame) -> DataFrame:
    """Count requests by edge validation result and lake parsing result, to show how often they disagree."""
    validated_df = validation.with_validation_results(
        payloads.opened(requests_df, "body")
    ).withColumns(parsing.faults())
    lake_verdict = (
        F.when(~F.col("is_event"), "dropped")
        .when(F.isnotnull("reason"), "nulled")
        .otherwise("kept")
    )
    return validated_df.groupBy(
        F.col("accepted").alias("edge_accepted"), lake_verdict.alias("lake_verdict")
    ).agg(
        F.count("*").alias("request_count"),
        F.min("request_id").alias("first_request_id"),
    )


def _field_type_struct(name: Column, json_type: Column) -> Column:
    return F.struct(name.alias("field_name"), json_type.alias("json_type"))
