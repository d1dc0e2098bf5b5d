"""Tests that details are rendered in small chunks of responses, regardless of batch size."""

import json

import pyarrow as pa

from sheetwarden.functions import detail_text


def test_large_batch_is_rendered_in_chunks_preserving_row_alignment(spark):
    values = [[str(number), "x" * 100_000] for number in range(12)]
    payloads = [
        None,
        *(json.dumps({"errors": [{"details": {"value": value}}]}) for value in values),
    ]
    chunks = list(detail_text._chunk_responses(pa.array(payloads)))
    assert sum(chunks, []) == payloads and list(map(len, chunks)) == [4, 3, 3, 3]

    responses_df = spark.createDataFrame(
        list(enumerate(payloads)), "no int, text string"
    ).repartition(1)
    tables = detail_text.detail_tables(responses_df["text"], [("errors",)])
    actual = dict(responses_df.select("no", tables["errors"][0][0]["cells"]).collect())
    assert actual == dict(enumerate([None, *values]))
