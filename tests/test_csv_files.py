"""Reading delivered CSV files from a folder gives the same lines and facts as a stored lines table.

The files are the made-up golden files of test_golden, written to disk here.
"""

from __future__ import annotations

import os

from promolens.plans import export_jobs
from promolens.sources.csv_files import csv_file_lines
from tests.test_golden import STANDARD_EXPORT, PREAMBLE_EXPORT, write_files


def test_csv_folder_matches_lines_table(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    texts = {"standard.csv": "\ufeff" + STANDARD_EXPORT + "\n", "preamble.csv": PREAMBLE_EXPORT.replace("\n", "\r\n") + "\r\n"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    lines = csv_file_lines(spark, folder)
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    # The text reader drops a leading byte-order mark; the parser would ignore it anyway.
    expected = sorted(
        (name, i, line.lstrip("\ufeff") if i == 1 else line)
        for name, text in texts.items() for i, line in enumerate(text.split("\n")[:-1], start=1)
    )
    assert got == expected
    table_dir = write_files(spark, os.path.join(scratch, "table"), {"standard.csv": STANDARD_EXPORT, "preamble.csv": PREAMBLE_EXPORT})
    from_files = sorted(map(tuple, export_jobs.ingest_lines(lines).collect()), key=str)
    from_table = sorted(map(tuple, export_jobs.ingest_export_files(spark, table_dir).collect()), key=str)
    assert from_files == from_table and len(from_files) == 10


def test_line_numbers_survive_many_splits(spark, scratch):
    folder = os.path.join(scratch, "big")
    os.makedirs(folder)
    with open(os.path.join(folder, "big.csv"), "w", encoding="utf-8") as fh:
        fh.write("".join(f"{i},x{'y' * (i % 7)}\n" for i in range(1, 5001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
        rows = csv_file_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 5000
    assert all(int(r.line.split(",")[0]) == r.line_no for r in rows)


def test_files_of_one_name_stay_apart(spark, scratch):
    """Each file is read by its own header; first values follow the order of the folders."""
    texts = {
        "b": "id,date,조회수_전체,상담수_전체,name\n1,2024-03-01,1,1,\"open quote",
        "a 1+é": PREAMBLE_EXPORT,
        "a": "date,id,name,상담수_전체,조회수_전체\n2024-03-01,1,First,2,3",
        "a.csv": "id,date,조회수_전체,상담수_전체,name\n1,2024-03-02,1,1,Second",
    }
    root = os.path.join(scratch, "tree")
    for name, text in texts.items():
        os.makedirs(os.path.join(root, name))
        with open(os.path.join(root, name, "export.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    assert {r.file_name for r in csv_file_lines(spark, root).collect()} == {f"{name}/export.csv" for name in texts}
    assert {r.file_name for r in csv_file_lines(spark, f"{root}/a*").collect()} == {f"{name}/export.csv" for name in texts if name != "b"}
    found = export_jobs.ingest_csv_folder(spark, root).collect()
    table = write_files(spark, os.path.join(scratch, "table"), texts)
    assert sorted(map(repr, found)) == sorted(map(repr, export_jobs.ingest_export_files(spark, table).collect()))
    assert {(r.offer_id, r.views, r.offer_name) for r in found if r.offer_id == "1"} == {("1", 4, "First"), ("1", 1, "First")}
