"""Landing files read by header name."""

from __future__ import annotations

import os
import tempfile

import pytest

from dataloom import schemas
from dataloom.sources.landing import landing_files, read_landing_files

DDL = "name string, n bigint, x double"


def landed(spark, files):
    """Write files made up for the test and read them back."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
        with open(f"{folder}/{path}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    paths = [r["path"] for r in landing_files(spark, folder).orderBy("path").collect()]
    return read_landing_files(spark, folder, paths, schemas.struct_of(spark, DDL))


def test_fields_follow_the_header_of_their_file(spark):
    rows = landed(spark, {
        "dt=2024-03-01/a.csv": "name|n|x\n é |1|0.5\n\"a|\"\"b\"\"\r\nc\"||\n",
        "dt=2024-03-01/b.csv": "extra|x|name|n\nz|2.5||7\n",
        "dt=late%3A1/c.csv": "n\n3\n",
    })
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        (" é ", 1, 0.5, "2024-03-01"), ('a|"b"\r\nc', None, None, "2024-03-01"), (None, 7, 2.5, "2024-03-01"),
        (None, 3, None, "late:1")], key=str)


@pytest.mark.parametrize("line", ["a|b|1", "a|1|1|1"])
def test_lines_that_do_not_fit_fail_the_load(spark, line):
    with pytest.raises(Exception, match="(?i)malformed"):
        landed(spark, {"dt=1/a.csv": f"name|n|x\n{line}\n"}).collect()
