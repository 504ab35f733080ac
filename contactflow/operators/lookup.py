"""Lookups of distinct keys through a caller-supplied remote service.

A people-directory service answers questions about speakers ten keys per
request and rate-limits its callers, so failed calls are retried with a
doubling pause. The keys are made distinct in Spark first (so a key repeated a million times
costs one call), spread over partitions, and each task calls the service for
batches of ten of its keys. Every key gets a row: the answer, or the error of
its last attempt, and the number of attempts. Task retries repeat calls, so
callers store the result (for example with ``checkpoint`` or a written table)
before using it twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.functions import text as T

LOOKUP_SCHEMA = "key string, answer string, error string, attempts int"

# A service takes a list of keys and returns a dict from key to answer text
# (keys it does not know are missing). It raises to signal a failed call.
Service = Callable[[list[str]], dict]


def speaker_lookup_keys(speaker_rows: DataFrame) -> DataFrame:
    """Distinct lookup keys of staged speakers: normalised full name and company."""
    name = T.norm(F.concat(T.nz("speaker_first_name"), F.lit(" "), T.nz("speaker_last_name")))
    key = F.concat_ws("|", name, T.norm("company_name"))
    return speaker_rows.select(key.alias("key")).filter(name != "").distinct()


def _call_with_retries(service: Service, keys: list[str], attempts: int, pause: float):
    error = None
    for attempt in range(1, attempts + 1):
        try:
            return service(keys), None, attempt
        except Exception as err:  # the service's failure is recorded, not raised
            error = f"{type(err).__name__}: {err}"
            if attempt < attempts:
                time.sleep(pause * 2 ** (attempt - 1))
    return None, error, attempts


def batched_lookup(
    keys: DataFrame,
    service: Service,
    batch_size: int = 10,
    attempts: int = 3,
    pause: float = 1.0,
    partitions: int | None = None,
) -> DataFrame:
    """Answers of ``service`` for every distinct ``key``, ``batch_size`` keys per call.

    ``partitions`` bounds how many tasks call the service at once.
    """
    distinct = keys.select("key").distinct()
    if partitions:
        distinct = distinct.repartition(partitions, "key")

    def per_partition(frames):
        for frame in frames:
            values = [k for k in frame["key"].tolist() if k is not None]
            out = []
            for i in range(0, len(values), batch_size):
                chunk = values[i : i + batch_size]
                answers, error, tries = _call_with_retries(service, chunk, attempts, pause)
                for k in chunk:
                    answer = None if answers is None else answers.get(k)
                    out.append((k, None if answer is None else str(answer), error, tries))
            yield pd.DataFrame(out, columns=["key", "answer", "error", "attempts"]).astype(
                {"attempts": "int32"}
            )

    return distinct.mapInPandas(per_partition, LOOKUP_SCHEMA)


def lookup_errors(results: DataFrame) -> DataFrame:
    """Keys whose every attempt failed."""
    return results.filter(F.col("error").isNotNull())


