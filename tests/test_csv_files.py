"""Splittable CSV reader tests. All files, including malformed ones, are synthetic."""

import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from pricetide.schemas import PRICE_COLUMNS
from pricetide.sources import csv_files
from pricetide.sources.change_files import ChangeFolder
from pricetide.sources.csv_files import CsvFiles
from pricetide.streaming.price_load import PriceLoadStream
from tests.support.rows import make_change_record, collect_sorted, write_csv

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    ',"',
    " ",
    "ø",
    "\\",
    "x" * 200,
    "\n",
    "\r\n",
    "\n\n",
    "\r",
]


def make_edge_case_rows() -> list[dict]:
    rng = random.Random(8)
    items = [
        '27" monitor',
        "a\r\nb",
        "\n" + ",".join(make_change_record(99, 99).values()) + "\n",
    ]
    items += ["".join(rng.choices(CSV_FRAGMENTS, k=n % 9 + 1)) for n in range(45)]
    return [make_change_record(n, n, item=item) for n, item in enumerate(items)]


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows", "ending"),
    [
        (1 << 27, 10_000, "\r\n"),
        (1 << 27, 2, "\n"),
        (900, 3, "\n"),
        (170, 10_000, "\r\n"),
    ],
)
def test_preserves_field_values_regardless_of_input_splits(
    spark, tmp_path, configure, split_bytes, batch_rows, ending
):
    configure(MAX_PARTITION_BYTES_KEY, split_bytes)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    write_csv(tmp_path / "a.csv", make_edge_case_rows(), ending=ending)
    feed = ChangeFolder(spark, str(tmp_path)).feed()
    assert feed.defects == {}
    expected = [
        ("a.csv", n, *row.values(), None)
        for n, row in enumerate(make_edge_case_rows(), start=1)
    ]
    assert collect_sorted(feed.lines) == expected


def test_reads_uncompressed_file_in_parallel_in_batch_and_streaming(
    spark, warehouse, tmp_path, configure
):
    def count_partitions(df) -> int:
        return df.select(spark_partition_id()).distinct().count()

    configure(MAX_PARTITION_BYTES_KEY, 2000)
    write_csv(tmp_path / "changes" / "a.csv", make_edge_case_rows(), ending="\r\n")
    job = PriceLoadStream(warehouse, str(tmp_path / "changes"))
    partition_counts = []
    original_write_batch = job.write_batch
    job.write_batch = lambda batch_df, batch_id: (
        partition_counts.append(count_partitions(batch_df)),
        original_write_batch(batch_df, batch_id),
    )
    items = [item for _, item in collect_sorted(job.drain(), "id", "item")]
    assert items == [row["item"] for row in make_edge_case_rows()]
    assert (
        partition_counts
        == [count_partitions(csv_files.read_lines(spark, [job.folder.path]))]
        and partition_counts[0] > 3
    )


@pytest.mark.parametrize("split_bytes", [500, 1 << 27])
def test_unclosed_quote_marks_file_malformed_and_drops_remaining_lines(
    spark, tmp_path, configure, split_bytes
):
    configure(MAX_PARTITION_BYTES_KEY, split_bytes)
    write_csv(tmp_path / "a.csv", [make_change_record(n, n) for n in range(20)])
    (tmp_path / "a.csv").write_text(
        (tmp_path / "a.csv").read_text().replace("item 2", '"item 2')
    )
    feed = ChangeFolder(spark, str(tmp_path)).feed()
    assert feed.defects == {"a.csv": "malformed"}
    assert collect_sorted(feed.records, "item") == [("item 0",), ("item 1",)]


def test_raises_when_input_splits_change_between_passes(spark, tmp_path, configure):
    write_csv(tmp_path / "a.csv", make_edge_case_rows())
    feed = ChangeFolder(spark, str(tmp_path)).feed()
    configure(MAX_PARTITION_BYTES_KEY, 5000)
    with pytest.raises(PythonException, match="changed meanwhile"):
        feed.records.collect()


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"),
    [(1 << 27, 10_000), (1 << 27, 2), (900, 3), (170, 10_000)],
)
def test_single_pass_parse_matches_two_pass_parse(
    spark, tmp_path, configure, split_bytes, batch_rows
):
    configure(MAX_PARTITION_BYTES_KEY, split_bytes)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    unquoted_rows = [make_change_record(n % 7, n, item=None) for n in range(20)]
    write_csv(tmp_path / "parts.1", make_edge_case_rows(), ending="\r\n")
    write_csv(tmp_path / "parts.2", unquoted_rows, header=["wrong"])
    write_csv(tmp_path / "unwanted.1", unquoted_rows)
    text = (tmp_path / "unwanted.1").read_text()
    (tmp_path / "late_header.1").write_text("\n" * 1000 + text + "too,few\n")
    (tmp_path / "unclosed.1").write_text(text + '"' + text)
    (tmp_path / "blank.1").write_text("\n\r\n")

    def resolve_file_name(uri: str) -> str | None:
        name = uri.rpartition("/")[2].partition(".")[0]
        return None if name == "unwanted" else name

    lines_df = csv_files.read_lines(spark, [str(tmp_path)])
    two_pass = CsvFiles.parse(lines_df, PRICE_COLUMNS, resolve_file_name)
    single_pass = CsvFiles.parse(
        lines_df, PRICE_COLUMNS, resolve_file_name, store_as=lambda df: df
    )
    assert (
        single_pass.found
        == two_pass.found
        == {
            "parts": None,
            "late_header": None,
            "unclosed": "malformed",
            "blank": "bad_header",
        }
    )
    stored_rows = collect_sorted(single_pass.stored)
    assert (
        stored_rows == collect_sorted(two_pass.rows)
        and len(stored_rows) == 48 + 21 + 21 + 20
    )


def test_preserves_field_values_in_fully_quoted_records(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'"a","b"\n" x ",""\n"x\r\ny","z"\n"x,y","z"\n"""","x"",""y"\n"x"y,"z"\n"x","y",""\n""\n'
    )
    lines_df = csv_files.read_lines(spark, [str(tmp_path)])
    parsed_df = CsvFiles.parse(lines_df, ["a", "b"], lambda uri: "a.csv").rows
    assert [row[2:] for row in collect_sorted(parsed_df)] == [
        (" x ", None, None),
        ("x\r\ny", "z", None),
        ("x,y", "z", None),
        ('"', 'x","y', None),
        ("xy", "z", None),
        ("x", "y", "malformed"),
        (None, None, "malformed"),
    ]


def test_quoted_record_fast_path_decodes_invalid_utf8_consistently(
    spark, tmp_path, capsys
):
    invalid_utf8 = (
        b"\xff",
        b"x\xc3",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98",
        b"\xc0\xaf",
        b"\x80",
    )
    records = (b'"%b","%b"\n' % (a, b) for a in invalid_utf8 for b in (b"y", b"y,z"))
    (tmp_path / "a.csv").write_bytes(b"a,b\n" + b"".join(records))
    lines_df = csv_files.read_lines(spark, [str(tmp_path)])
    parsed_df = CsvFiles.parse(lines_df, ["a", "b"], lambda uri: "a.csv").rows
    _, a_values, b_values = zip(*collect_sorted(parsed_df, "record_no", "a", "b"))
    assert a_values[::2] == a_values[1::2] and b_values == ("y", "y,z") * len(
        invalid_utf8
    )
    parsed_df.explain("formatted")
    assert "split(replace(record" in capsys.readouterr().out
