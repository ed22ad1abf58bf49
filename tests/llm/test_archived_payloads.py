"""Every payload is in some archive."""

from __future__ import annotations

from torque.llm import warc
from torque.llm.workspace import new_folder


def test_a_page_id_with_two_payloads_keeps_both(spark):
    pages = spark.createDataFrame([(1, "a", "first"), (5, "b", "first"), (5, "b", "second")], "page_id long, url string, html string")
    folder = f"file://{new_folder(spark, 'warc').removeprefix('file:')}"
    index = warc.write_archives(pages, folder, "2025-01-01T00:00:00Z")
    records = warc.read_records(index, folder).collect()
    stored = [(r.page_id, bytes(r.payload)) for r in records if r.fields["WARC-Type"] == "response"]
    assert sorted(stored) == [(1, b"first"), (5, b"second")] and len(records) == 3
