import os

from rivulet.sources.text_files import scan_text_folder


def test_scan_numbers_lines_across_blocks(spark, scratch):
    root = os.path.join(scratch, "texts")
    os.makedirs(os.path.join(root, "inbox", "a"))
    big = [f"line {i} " + "x" * (i % 50) for i in range(4000)]
    with open(os.path.join(root, "inbox", "a", "big.txt"), "wb") as fh:
        fh.write("\n".join(big).encode() + b"\n")
    odd = ["", "  lead", "trail  ", "cr\r", "\tt", "mid\rcr", "last"]
    with open(os.path.join(root, "inbox", "odd.txt"), "wb") as fh:
        fh.write("\n".join(odd).encode())  # no final newline
    prev = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = scan_text_folder(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prev)
    got = {(r.file_path, r.line_no): r.value for r in rows}
    assert len(rows) == len(got) == len(big) + len(odd)
    for i, v in enumerate(big, 1):
        assert got[("inbox/a/big.txt", i)] == v
    expected_odd = ["", "  lead", "trail  ", "cr", "\tt", "mid\rcr", "last"]
    for i, v in enumerate(expected_odd, 1):
        assert got[("inbox/odd.txt", i)] == v
