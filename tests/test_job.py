"""The command-line job: text in, ordered ranking text out."""

import os
import subprocess
import sys

from rankweave.plans.job import main, rank_file, results_path
from rankweave.sources.ranking_text import read_ranking_text

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_rank_file_reads_folders_and_counts_every_line(spark, scratch):
    source = scratch("text")
    os.makedirs(os.path.join(source.replace("file:", ""), "sub"))
    base = source.replace("file:", "")
    with open(os.path.join(base, "a.txt"), "w") as f:
        f.write("1\n2\t3\n3\t2\n4\t2 1\n5\t2 4 6\n")
    with open(os.path.join(base, "sub", "b.txt"), "w") as f:
        f.write("6\t2 5\n7\t2\n8\t2\n9\t2 5\n10\t5\n11\t5")
    out = scratch("out")
    result = rank_file(spark, source, out)
    assert result.node_count == 11 and result.iterations == 6
    lines = read_ranking_text(spark, results_path(spark, out)).orderBy("position").collect()
    assert [r.id for r in lines] == ["2", "3", "5", "4", "6", "1", "10", "11", "7", "8", "9"]
    with open(os.path.join(base, "a.txt"), "a") as f:
        f.write("12\t3\n")
    first = results_path(spark, out)
    assert rank_file(spark, source, out).node_count == 12
    assert results_path(spark, out) > first
    assert read_ranking_text(spark, results_path(spark, out)).count() == 12 and read_ranking_text(spark, first).count() == 11


def test_wrong_arguments_exit_non_zero():
    env = dict(os.environ, PYTHONPATH=ROOT)
    proc = subprocess.run([sys.executable, "-m", "rankweave.plans.job", "only-one"], env=env, capture_output=True)
    assert proc.returncode != 0
    assert main(["in", "out", "--damping", "1.5"]) == 2


def test_line_ids_follow_files_and_lines(spark, scratch):
    from rankweave.sources.adjacency import read_adjacency_text

    base = scratch("ids").replace("file:", "")
    os.makedirs(base)
    for name, text in (("b.txt", "x\ny\n"), ("a.txt", "p\r\nq\r\n\nr")):
        with open(os.path.join(base, name), "w", newline="") as f:
            f.write(text)
    got = [(r.line_id, os.path.basename(r.file_name), r.line_no, r.line) for r in read_adjacency_text(spark, base).orderBy("line_id").collect()]
    assert got == [(0, "a.txt", 1, "p"), (1, "a.txt", 2, "q"), (2, "a.txt", 3, ""), (3, "a.txt", 4, "r"),
                   (4, "b.txt", 1, "x"), (5, "b.txt", 2, "y")]


def test_reader_takes_a_file_and_a_glob(spark, scratch):
    from rankweave.sources.adjacency import read_adjacency_text

    base = scratch("glob").replace("file:", "")
    os.makedirs(base)
    for name, text in (("p1.txt", "a\tb\n"), ("p2.txt", "b\ta\n"), ("other.dat", "c\n")):
        with open(os.path.join(base, name), "w") as f:
            f.write(text)
    one = [r.line for r in read_adjacency_text(spark, os.path.join(base, "p2.txt")).collect()]
    assert one == ["b\ta"]
    globbed = [r.line for r in read_adjacency_text(spark, os.path.join(base, "p*.txt")).orderBy("line_id").collect()]
    assert globbed == ["a\tb", "b\ta"]
