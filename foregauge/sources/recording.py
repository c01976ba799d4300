"""Replay recorded service responses to simulate a collection run offline.

The recording holds responses for individual points, by hour and attempt. Requests are joined
to it per point, so a replay runs as an ordinary distributed join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foregauge.functions.clock import floor_to_hour
from foregauge.operators.lookup import join_dimension
from foregauge.operators.responses import is_successful_response
from foregauge.operators.selection import deduplicate
from foregauge.schemas import REQUEST_COORDINATES, STRING
from foregauge.session import checkpoint_dataframe
from foregauge.sources.service import MAX_ATTEMPTS, RETRYABLE_STATUSES, RESPONSE_SCHEMA

REQUEST_COLUMNS = ["collector_id", "request_no", "fetched_at", "location_count"]


@dataclass(frozen=True)
class RecordedService:
    """A forecast service that replays responses from the ``service_answers`` table."""

    recording: DataFrame

    def replies(self, requests: DataFrame) -> DataFrame:
        """Return the final response per request and recorded hour, simulating live retries.

        A point's response applies until one is recorded for a later attempt, and a point with no
        response times out. If any point fails, the whole request fails with the first failure.
        """
        recorded_responses = self.recording.withColumn(
            "fetched_at", floor_to_hour(F.col("asked_at"))
        )
        hours = recorded_responses.agg(
            F.collect_set(F.col("fetched_at").cast(STRING))
        ).first()[0]
        points = F.arrays_zip(
            F.col("latitudes").alias("request_latitude"),
            F.col("longitudes").alias("request_longitude"),
        )
        request_points = (
            requests.withColumn(
                "fetched_at", F.explode(F.lit(hours).cast("array<timestamp_ntz>"))
            )
            .select(*REQUEST_COLUMNS, F.posexplode(points).alias("position", "point"))
            .select(*REQUEST_COLUMNS, "position", "point.*")
        )
        joined = join_dimension(
            request_points,
            _responses_by_attempt(recorded_responses),
            [*REQUEST_COORDINATES, "fetched_at"],
            [*REQUEST_COLUMNS, "position"],
        )
        attempts_by_position = F.sort_array(
            F.collect_list(F.struct("position", "tries"))
        )["tries"]
        by_request = joined.groupBy(REQUEST_COLUMNS).agg(
            attempts_by_position.alias("points")
        )

        retryable_codes = [status for status in RETRYABLE_STATUSES if status]
        responses = F.transform(
            F.sequence(F.lit(1), F.lit(MAX_ATTEMPTS)), _build_response
        )
        terminal_attempts = F.filter(
            responses,
            lambda response: ~response["http_status"].isin(retryable_codes)
            | (response["attempts"] == MAX_ATTEMPTS),
        )
        final_responses = by_request.select(
            *REQUEST_COLUMNS, F.inline(F.slice(terminal_attempts, 1, 1))
        )
        return checkpoint_dataframe(
            final_responses.select(RESPONSE_SCHEMA.fieldNames())
        )

    def answers(self, entries: DataFrame) -> DataFrame:
        """Return all recorded responses for the points in ``entries``."""
        points = checkpoint_dataframe(entries.select(REQUEST_COORDINATES).distinct())
        return join_dimension(
            self.recording, points, REQUEST_COORDINATES, ["answer_id"], "inner"
        )


def _responses_by_attempt(recorded_responses: DataFrame) -> DataFrame:
    """Collect one response per recorded attempt for each point and hour."""
    valid_attempts = recorded_responses.filter(
        F.col("attempt") <= MAX_ATTEMPTS
    ).withColumn("from_attempt", F.greatest("attempt", F.lit(1)))
    key = [*REQUEST_COORDINATES, "fetched_at"]
    order_by = ["attempt", F.bitwise_not("answer_id")]
    response = F.struct(
        "from_attempt", is_successful_response().alias("good"), "http_status", "body"
    )
    deduplicated = deduplicate(valid_attempts, [*key, "from_attempt"], order_by, "last")
    return checkpoint_dataframe(
        deduplicated.groupBy(key).agg(F.collect_list(response).alias("tries"))
    )


def _build_response(attempt: Column) -> Column:
    responses = F.transform(
        "points",
        lambda attempts: F.array_max(
            F.filter(attempts, lambda response: response["from_attempt"] <= attempt)
        ),
    )
    failures = F.filter(responses, lambda response: ~response["good"].eqNullSafe(True))
    effective_response = F.concat(failures, responses)[0]
    json_array = F.concat(F.lit("["), F.array_join(responses["body"], ","), F.lit("]"))
    body = F.when((F.size(failures) == 0) & (F.size("points") > 1), json_array)
    return F.struct(
        effective_response["http_status"].alias("http_status"),
        body.otherwise(effective_response["body"]).alias("body"),
        attempt.alias("attempts"),
        F.when(
            effective_response["http_status"].isNull(), "TimeoutError: no answer"
        ).alias("error"),
    )
