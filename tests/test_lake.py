"""Lake jobs: versioned processed tables and report files."""

from __future__ import annotations

import csv
import glob
import os
import tempfile
from torque.sources.lake import read_raw


def test_command_line_runner_writes_a_job(spark, sf0001):
    from torque import jobs
    from torque.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    main(["payment_methods", sf0001, "--output", out])
    assert spark.read.parquet(out).count() == jobs.payment_methods(spark, sf0001).count()


def test_raw_csv_round_trip_keeps_text_exactly(spark):
    from rows import raw_table
    from torque.sources.lake import write_raw_csv

    # Made-up customer rows with padding, accents, quotes, commas and NULLs.
    rows = [
        {"cliente_id": "CLI00001", "nome": '  João "Jota", da Silva ', "cidade": "são paulo",
         "ano_veiculo": "2010.0", "data_cadastro": "2021-02-03"},
        {"cliente_id": " CLI00002", "nome": "Ana\nMaria", "cidade": None, "ano_veiculo": "00123",
         "data_cadastro": "31/12/2023"},
        {"cliente_id": None, "nome": "", "cidade": "x-y", "ano_veiculo": "n/a", "data_cadastro": None},
    ]
    df = raw_table(spark, "clientes", rows)
    folder = tempfile.mkdtemp(prefix="csv-")
    write_raw_csv(df, os.path.join(folder, "clientes"))
    write_raw_csv(df, os.path.join(folder, "clientes"))  # the newest export counts
    back = read_raw(spark, folder, "clientes", fmt="csv")
    key = lambda r: tuple("" if v is None else v for v in r)
    got = sorted((tuple(r) for r in back.collect()), key=key)
    want = sorted((tuple(r) for r in df.collect()), key=key)
    # an empty field and a NULL are the same thing in a CSV export
    normalise = lambda t: tuple(None if v == "" else v for v in t)
    assert [normalise(t) for t in got] == [normalise(t) for t in want]
