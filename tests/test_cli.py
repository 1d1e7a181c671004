"""The command-line runner writes the same lines as the jobs."""

from __future__ import annotations

from tallyline import cli
from tallyline.sources import read_lines


def test_cli_word_frequencies_from_text_files(spark, scratch):
    with open(f"{scratch}/a.txt", "w", encoding="utf-8") as fh:
        fh.write("b a a\nc!\n")
    cli.main(["word_frequencies", f"{scratch}/a.txt", f"{scratch}/out"])
    assert [r.value for r in read_lines(spark, f"{scratch}/out").collect()] == ["a\t2", "b\t1", "c\t1"]
    with open(f"{scratch}/p.csv", "w", encoding="utf-8") as fh:
        fh.write("1,1990,1,1988,US,CA,x\n2,1990,1,1988,US,CA,x\n3,1990\n")
    cli.main(["chained_ids_and_sizes", f"{scratch}/p.csv", f"{scratch}/ch"])
    assert [r.value for r in read_lines(spark, f"{scratch}/ch/ids").collect()] == ["USCA\t1,2"]
    assert [r.value for r in read_lines(spark, f"{scratch}/ch/sizes").collect()] == ["USCA\t2"]
