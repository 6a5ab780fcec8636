"""Scoring envelope rows with a saved Spark ML model or a remote endpoint.

* :func:`score_model`    loads a saved ``PipelineModel`` once and appends every
  column its stages produce.  The model sees the envelope columns; stages
  that need feed fields unpack ``payload_json`` themselves (for instance a
  ``SQLTransformer``).  A model that yields no prediction column is an error.
* :func:`score_endpoint` sends each row's payload to an endpoint through an
  Arrow-batched iterator UDF.  The client is built once per task from a
  caller-supplied factory (never pickled from the driver); a call that fails
  gives NULL ``prediction_raw`` and the error text in ``prediction_error``;
  a NULL payload is not sent.  A task can keep several calls open at a time.
  Task retries may call the endpoint again; a client with ``invoke_keyed``
  gets a key with each call by which the endpoint can tell.  Output rows are
  still committed once by the sink.
* :func:`score_optional` picks one of the two, or neither, once per run.
"""

from __future__ import annotations

import hashlib
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class EndpointClient(Protocol):
    """What :func:`score_endpoint` needs from a client: one call per payload.

    A client may also offer ``invoke_batch(bodies, content_type)`` returning
    one reply text (or an exception instance) per body; it is then used for
    each Arrow batch instead of one call per row.  Or it may offer
    ``invoke_keyed(body, content_type, key)``: calls with the same payload
    carry the same key, whatever the task or run.  With several open calls
    the client is used from several threads.
    """

    def invoke(self, body: bytes, content_type: str) -> str: ...


ClientFactory = Callable[[], EndpointClient]

_REPLY = T.StructType(
    [T.StructField("prediction_raw", T.StringType()), T.StructField("prediction_error", T.StringType())]
)


def load_model(model_path: str) -> PipelineModel:
    return PipelineModel.load(model_path)


def score_model(
    df: DataFrame,
    model: PipelineModel | str,
    prediction_col: str = "prediction",
) -> DataFrame:
    """Append the model's output columns to every row (batch or streaming)."""
    if isinstance(model, str):
        model = load_model(model)
    scored = model.transform(df)
    if prediction_col not in scored.columns:
        raise ValueError(f"model output has no column {prediction_col!r}; columns: {scored.columns}")
    return scored


def call_key(body: bytes) -> str:
    """Names a call by what it sends."""
    return hashlib.sha256(body).hexdigest()


def _scorer(factory: ClientFactory, content_type: str, open_calls: int):
    def error_text(exc: BaseException) -> str:
        return f"{type(exc).__name__}: {exc}"

    def single(client, pool, bodies: list[bytes]) -> list:
        def call(body: bytes):
            try:
                if hasattr(client, "invoke_keyed"):
                    return client.invoke_keyed(body, content_type, call_key(body))
                return client.invoke(body, content_type)
            except Exception as exc:  # a failed call gives NULL and its error text
                return exc

        return list(pool.map(call, bodies))

    def batched(client, pool, bodies: list[bytes]) -> list:
        try:
            replies = list(client.invoke_batch(bodies, content_type))
        except Exception as exc:  # the whole batch failed: every row carries the error
            return [exc] * len(bodies)
        if len(replies) != len(bodies):
            return [RuntimeError(f"{len(replies)} replies for {len(bodies)} payloads")] * len(bodies)
        return replies

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        client = factory()
        call = batched if hasattr(client, "invoke_batch") else single
        with ThreadPoolExecutor(open_calls) as pool:
            for payloads in batches:
                present = [i for i, p in enumerate(payloads) if p is not None]
                replies = call(client, pool, [payloads.iloc[i].encode("utf-8") for i in present]) if present else []
                raw: list = [None] * len(payloads)
                err: list = [None] * len(payloads)
                for i, reply in zip(present, replies):
                    if isinstance(reply, BaseException):
                        err[i] = error_text(reply)
                    else:
                        raw[i] = reply
                yield pd.DataFrame({"prediction_raw": raw, "prediction_error": err})

    return F.pandas_udf(score, _REPLY)


def score_endpoint(
    df: DataFrame,
    client_factory: ClientFactory,
    input_col: str = "payload_json",
    output_col: str = "prediction_raw",
    error_col: str = "prediction_error",
    content_type: str = "application/json",
    open_calls: int = 1,
) -> DataFrame:
    """Append the endpoint's reply text (and the error of failed calls) to every row; at most ``open_calls`` at a time per task."""
    reply = _scorer(client_factory, content_type, open_calls)(F.col(input_col))
    return df.withColumn("_reply", reply).select(
        *df.columns,
        F.col("_reply.prediction_raw").alias(output_col),
        F.col("_reply.prediction_error").alias(error_col),
    )


def score_optional(
    df: DataFrame,
    model_path: str | None = None,
    client_factory: ClientFactory | None = None,
    input_col: str = "payload_json",
) -> DataFrame:
    """Saved-model scoring if a model path is set, else endpoint scoring if a
    client is set, else the rows unchanged.  Decided once, when the plan is built."""
    if model_path:
        return score_model(df, model_path)
    if client_factory is not None:
        return score_endpoint(df, client_factory, input_col)
    return df


class HttpJsonClient:
    """Endpoint client that POSTs the payload to a URL and returns the reply text."""

    def __init__(self, url: str, timeout_s: float = 10.0, headers: dict[str, str] | None = None):
        self.url = url
        self.timeout_s = timeout_s
        self.headers = dict(headers or {})

    def invoke(self, body: bytes, content_type: str) -> str:
        return self.invoke_keyed(body, content_type, call_key(body))

    def invoke_keyed(self, body: bytes, content_type: str, key: str) -> str:
        """The key travels as header ``Idempotency-Key``."""
        headers = {"Content-Type": content_type, "Idempotency-Key": key, **self.headers}
        request = urllib.request.Request(self.url, data=body, method="POST", headers=headers)
        with urllib.request.urlopen(request, timeout=self.timeout_s) as response:
            return response.read().decode("utf-8")


def http_client_factory(url: str, timeout_s: float = 10.0) -> ClientFactory:
    """Factory of :class:`HttpJsonClient`, safe to ship to executors."""

    def build() -> EndpointClient:
        return HttpJsonClient(url, timeout_s)

    return build

