"""Model and endpoint scoring with models and clients the tests build."""

import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from feedline.operators.scoring import score_endpoint, score_model, score_optional


def make_echo_client():
    """Made-up client for the test: replies with the payload's member count, fails on 'bad'.

    Built inside a function so the class travels to the Python workers by value.
    """

    class EchoClient:
        def invoke(self, body, content_type):
            assert content_type == "application/json"
            obj = json.loads(body)
            if obj.get("bad"):
                raise RuntimeError("refused")
            return json.dumps({"members": len(obj)})

    return EchoClient


def test_endpoint_scores_and_failures(spark):
    EchoClient = make_echo_client()
    df = spark.createDataFrame([('{"a":1,"b":2}',), ('{"bad":true}',), (None,)], "payload_json string")
    rows = {r["payload_json"]: r for r in score_endpoint(df, EchoClient).collect()}
    assert json.loads(rows['{"a":1,"b":2}']["prediction_raw"]) == {"members": 2}
    assert rows['{"bad":true}']["prediction_raw"] is None and "refused" in rows['{"bad":true}']["prediction_error"]
    assert rows[None]["prediction_raw"] is None and rows[None]["prediction_error"] is None


def test_model_needs_prediction_column(spark, scratch):
    df = spark.createDataFrame([("x",)], "payload_json string")
    good = PipelineModel(stages=[SQLTransformer(statement="SELECT *, 1.0 AS prediction FROM __THIS__")])
    bad = PipelineModel(stages=[SQLTransformer(statement="SELECT *, 1.0 AS score FROM __THIS__")])
    good.write().save(f"{scratch}/good")
    assert score_model(df, f"{scratch}/good").collect()[0]["prediction"] == 1.0
    with pytest.raises(ValueError):
        score_model(df, bad)
    assert score_optional(df).columns == ["payload_json"]
    assert "prediction" in score_optional(df, f"{scratch}/good", make_echo_client()).columns


def make_batch_client():
    """Made-up batch client for the test: one reply per payload, an error object for 'bad'."""

    class BatchClient:
        calls = 0

        def invoke(self, body, content_type):
            raise AssertionError("the batch method should be used")

        def invoke_batch(self, bodies, content_type):
            return [RuntimeError("refused") if json.loads(b).get("bad") else json.dumps({"n": len(json.loads(b))})
                    for b in bodies]

    return BatchClient


def test_endpoint_batches(spark):
    df = spark.createDataFrame([('{"a":1,"b":2}',), ('{"bad":true}',), (None,)], "payload_json string")
    rows = {r["payload_json"]: r for r in score_endpoint(df, make_batch_client()).collect()}
    assert json.loads(rows['{"a":1,"b":2}']["prediction_raw"]) == {"n": 2}
    assert rows['{"bad":true}']["prediction_raw"] is None and "refused" in rows['{"bad":true}']["prediction_error"]
    assert rows[None]["prediction_raw"] is None and rows[None]["prediction_error"] is None
