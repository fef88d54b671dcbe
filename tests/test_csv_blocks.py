"""Files cut into blocks at every size give the records of a single pass."""

from __future__ import annotations

import io
import random

import pytest
from pyspark.sql import functions as F

from lakepress.functions import filebytes
from lakepress.sources import csv_blocks
from lakepress.sources.csv_files import TOKEN_SCHEMA, tokenize

# Made-up files with quoted line ends, stray and doubled quotes, blank lines and lone CRs.
PIECES = ['"', '""', '"a\nb"', ",", "\n", "\r\n", "\r", "x", "é", ' "', '","', '"\n', "7,8\n"]


def made_up_file(seed: int) -> bytes:
    rng = random.Random(seed)
    return ("﻿" * (seed % 3 == 0) + "a,b\n" * (seed % 5 > 0) + "".join(rng.choices(PIECES, k=rng.randrange(60)))).encode()


@pytest.mark.parametrize("block", [1, 7, 30])
def test_blocks_in_order_give_all_records(block):
    for seed in range(400):
        content = made_up_file(seed)
        *_, header, records = filebytes.scan_csv(lambda: io.BytesIO(content))
        want = ([header] if header else []) + list(records)
        got, quoted = [], False
        for start in range(0, len(content), block):
            opener = lambda: io.BytesIO(content)
            _, n, n_open, q, q_open = filebytes.scan_block(opener, start, start + block)
            part = list(filebytes.block_records(opener, start, start + block, quoted))
            assert len(part) == (q if quoted else n), (seed, start)
            got += part
            quoted = q_open if quoted else n_open
        assert got == want, seed


@pytest.mark.parametrize("block", [16, 1 << 20])
def test_tokens_equal_those_of_whole_files(spark, tmp_path, block):
    contents = {f"{i}.csv": made_up_file(i) for i in range(60)}
    contents |= {"bad.csv": b"a,b\n" + b"1,2\n" * 20 + b"\xe9,2\n", "no.txt": b"a\n1\n", "empty.csv": b"", "blank.csv": b"\n\r\n"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    now = F.lit("2026-01-01").cast("timestamp")
    files = spark.createDataFrame([(n, len(c), bytearray(c), f"{tmp_path}/{n}") for n, c in contents.items()],
                                  "path string, length bigint, content binary, location string").withColumn("modification_time", now)
    want = sorted(map(str, tokenize(files.drop("location")).collect()))
    got = sorted(map(str, csv_blocks.tokenize_stored(files.drop("content"), f"{tmp_path}/run", ".csv", TOKEN_SCHEMA, block).collect()))
    assert got == want
