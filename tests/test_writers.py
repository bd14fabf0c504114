"""Writers: exact text layout, and round trips through the readers."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from itemsight.functions.numbers import shortest_decimal
from itemsight.plans import cohort, genesets, movies, rules
from itemsight.session import checkpoint_dir
from itemsight.sinks import text as sink
from itemsight.sources import readers


def test_itemsets_round_trip(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    lines = genesets.write_itemsets(spark, folder, output=os.path.join(scratch, "sets"))
    back = readers.parse_itemset_lines(lines)
    want = genesets.frequent_gene_sets(spark, folder)
    got = sorted((r.support, tuple(r["items"])) for r in back.collect())
    assert got == sorted((r.support, tuple(r["items"])) for r in want.collect())


def test_written_lines_keep_result_order(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "counts")
    cohort.write_counts(spark, folder, output=out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    want = [f"{r.disease}\t{r['count']}" for r in cohort.cohort_marker_counts(spark, folder).collect()]
    assert text.splitlines() == want


def test_rule_lines(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    lines = [r.line for r in rules.write_rules(spark, folder, output=os.path.join(scratch, "r")).collect()]
    found = rules.association_rules(spark, folder).collect()
    assert len(lines) == len(found)
    for line in lines:
        ante, cons, conf = line.split("\t")
        assert ante and cons.isdigit() and "." in conf and "E" not in conf


def test_average_and_top_list_lines(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    avg = movies.write_averages(spark, folder, output=os.path.join(scratch, "a"))
    parsed = avg.select(F.regexp_extract("line", r"^(.*),([^,]*)$", 1).alias("genre"),
                        F.regexp_extract("line", r"^(.*),([^,]*)$", 2).cast("double").alias("v"))
    want = {r.genre: r.avg_rating for r in movies.genre_average_rating(spark, folder).collect()}
    assert {r.genre: r.v for r in parsed.collect()} == want
    tops = [r.line for r in movies.write_top_lists(spark, folder, output=os.path.join(scratch, "t")).collect()]
    assert len(tops) == len(want)
    assert all(t.endswith("]") and ",[" in t for t in tops)


def test_quarantine_keeps_invalid_lines(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    q = os.path.join(scratch, "bad")
    valid = rules.read_itemsets(spark, folder, quarantine=q)
    n_bad = sink.read_lines(spark, q).count()
    counts = rules.itemset_size_counts(spark, folder).first()
    assert n_bad == counts.n_invalid and valid.count() == counts.n_itemsets


def test_invalid_lines_are_kept_without_being_asked(spark, data_dir):
    folder, kept = os.path.join(data_dir, "odd"), os.path.join(checkpoint_dir(spark).removeprefix("file:"), "quarantined-lines-*")
    before = set(glob.glob(kept))
    rules.association_rules(spark, folder)
    (written,) = set(glob.glob(kept)) - before
    want = rules.quarantined_itemset_lines(spark, folder).collect()
    assert sorted(r.line for r in sink.read_lines(spark, written).collect()) == sorted(r.line for r in want)


def test_lines_come_back_in_order_from_many_files(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbers = spark.range(5000).repartition(7).orderBy("id")
        sink.write_lines(numbers.selectExpr("cast(id as string) as line"), os.path.join(scratch, "lines"))
        lines = sink.read_lines(spark, os.path.join(scratch, "lines")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.line for r in lines] == [str(i) for i in range(5000)]


def test_tiny_numbers_are_plain_decimals(spark):
    values = [1.5e-25, -2e-30, 3.25e-7, 5e-324]
    for row in spark.createDataFrame([(v,) for v in values], "v double").select("v", shortest_decimal("v").alias("t")).collect():
        assert "E" not in row.t and float(row.t) == row.v
