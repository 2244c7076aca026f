"""Unknown message formats, on made-up messages and against the dead letters."""

from __future__ import annotations

import base64

from wattline.plans import raw, reports


def test_key_sets_of_unknown_messages(spark):
    # Made-up messages of no known format.
    texts = ['{"b": 1, "a": {"x": 2}}', '{"a": {"x": null}, "b": 7}', "{}", '{"B": 1}', "[1]", "not json"]
    rows = [(k, f"AN{k % 2}", base64.b64encode(text.encode()).decode()) for k, text in enumerate(texts)]
    found = reports.format_discovery(spark.createDataFrame(rows, "seq long, partition_key string, data string")).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, ["a_x", "b"], 2, 2), (2, 2, 0, [], 1, 1), (3, 3, 1, ["B"], 1, 1)]


def test_unknown_messages_add_up_to_the_dead_letters(spark, folder):
    counted = reports.format_discovery_job(spark, folder).groupBy().sum("message_count").first()[0] or 0
    assert counted == raw.dead_letter_job(spark, folder).where("reason = 'no_format'").count()
