"""Golden tests on small hand-made input files: read the text forms, run the
analyses, and compare with results worked out by hand.

The patients, genes, movies and ratings below are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from itemsight.operators import rules
from itemsight.plans import cohort, genesets, movies
from itemsight.sinks import text as sink
from itemsight.sources import readers

EXPRESSION = """patientid,geneid,expression_value
p1,42,1300000
p1,7,2000000
p1,7,2100000
p1,9,1500000
p2,42,1400000
p2,7,1250000.5
p2,9,3000000
p3,42,1.5E6
p3,7,1600000
p3,9,1250000
p4,42,1700000
p4,100,1800000
p5, 42 ,1900000
p5,100,1260000
p6,42,1250000
p6,7,NaN
p7,42,5000000
p8,42,5000000
p9,42,5000000
p10,7,1300000
p10,3,1300000
p10,3,1400000
"""

PATIENTS = """id,c1,c2,c3,diseases,c5
p1,x,x,x,breast-cancer diabetes,x
p2,x,x,x,breast-cancer leukemia,x
p3,x,x,x,lymphoma,x,
p4,x,x,x,prostate-cancer  asthma,x
p5,x,x,x,leukemia breast-cancer,x
p6,x,x,x,pancreatic-cancer,x
p7,x,x,x,diabetes Leukemia,x
p8,x,x,x,lymphoma,
p10,x,x,x,pancreatic-cancer,x
"""

MOVIES = """1,Alpha (1995),Drama|Comedy
2,"Bravo, The (1996)",Drama|Comedy
3,"Charlie, Delta, Echo (1997)",Drama
4,Foxtrot, Unquoted (1998),Drama
5,Golf (1999),Drama
6,Hotel (2000),Drama
7,India (2001),Horror
8,Juliet (2002),
9,Kilo (2003),(no genres listed)
"""

RATINGS = """1,1,5.0,100
2,1,4.0,101
3,1,3.0,102
1,2,4.5,103
2,2,3.5,104
1,3,2.0,105
2,3,3.0,106
3,4,1.0,107
3,5,4.0,108
7,6,5.0,109
1,8,2.0,110
2,9,0.5,111
3,99,5.0,112
"""


def _lines(spark, scratch, name, text):
    path = os.path.join(scratch, name)
    with open(path, "w") as handle:
        handle.write(text)
    return readers.scan_text(spark, path)


@pytest.fixture()
def gene_inputs(spark, scratch):
    expression = readers.parse_expression_lines(_lines(spark, scratch, "expression.txt", EXPRESSION))
    patients = readers.parse_patient_lines(_lines(spark, scratch, "metadata.txt", PATIENTS))
    return expression, patients


@pytest.fixture()
def movie_inputs(spark, scratch):
    catalog = readers.parse_movie_lines(_lines(spark, scratch, "movies.csv", MOVIES))
    ratings = readers.parse_rating_lines(_lines(spark, scratch, "ratings.csv", RATINGS))
    return catalog, ratings


def test_marker_counts_file_to_file(spark, scratch, gene_inputs):
    counts = cohort.marker_counts(*gene_inputs)
    out = os.path.join(scratch, "counts")
    sink.write_lines(sink.count_lines(counts), out)
    assert [r.line for r in sink.read_lines(spark, out).collect()] == [
        "breast-cancer\t3", "leukemia\t2", "lymphoma\t1", "prostate-cancer\t1"]


def test_gene_sets_and_rules_file_to_file(spark, scratch, gene_inputs):
    sets = genesets.mine_gene_sets(*gene_inputs, min_support=0.3, max_size=4)
    out = os.path.join(scratch, "sets")
    sink.write_lines(sink.itemset_lines(sets), out)
    lines = [r.line for r in sink.read_lines(spark, out).collect()]
    assert lines == ["5\t42", "4\t7", "3\t7\t42", "2\t7\t9", "2\t7\t9\t42", "2\t9", "2\t9\t42",
                     "2\t42\t100", "2\t100"]
    # the written file is the input of the rule job
    itemsets = readers.parse_itemset_lines(readers.scan_text(spark, out))
    found = rules.association_rules(itemsets, 0.6)
    rule_out = os.path.join(scratch, "rules")
    sink.write_lines(sink.rule_lines(found), rule_out)
    assert [r.line for r in sink.read_lines(spark, rule_out).collect()] == [
        "7 9\t42\t1.0", "9\t7\t1.0", "9\t42\t1.0", "9 42\t7\t1.0", "100\t42\t1.0",
        "7\t42\t0.75", "7 42\t9\t0.6666667"]


def test_genre_averages_file_to_file(spark, scratch, movie_inputs):
    out = os.path.join(scratch, "averages")
    sink.write_lines(sink.average_lines(movies.genre_averages(*movie_inputs)), out)
    got = sorted(r.line for r in sink.read_lines(spark, out).collect())
    assert got == ["(no genres listed),0.5", "Comedy,4.0", "Drama,3.5"]


def test_genre_averages_with_user_first_field(spark, scratch, movie_inputs):
    catalog, _ = movie_inputs
    ratings = readers.parse_rating_lines(_lines(spark, scratch, "r0.csv", RATINGS), movie_field=0)
    got = sorted((r.genre, r.avg_rating) for r in movies.genre_averages(catalog, ratings).collect())
    assert got == [("Comedy", 3.0625), ("Drama", 3.125), ("Horror", 5.0)]


def test_top_lists_file_to_file(spark, scratch, movie_inputs):
    out = os.path.join(scratch, "tops")
    sink.write_lines(sink.top_list_lines(movies.top_lists(*movie_inputs, k=5)), out)
    got = sorted(r.line for r in sink.read_lines(spark, out).collect())
    assert got == sorted([
        "(no genres listed),[Kilo (2003):1]",
        'Comedy,[Alpha (1995):3, "Bravo, The (1996)":2]',
        'Drama,[Alpha (1995):3, "Bravo, The (1996)":2, "Charlie, Delta, Echo (1997)":2, '
        "Foxtrot, Unquoted (1998):1, Golf (1999):1]",
    ])


def test_short_and_header_lines_are_dropped(spark, scratch):
    patients, dropped = readers.parse_patient_lines(_lines(spark, scratch, "p.txt", PATIENTS), count_dropped=True)
    ids = sorted(r.patient_id for r in patients.collect())
    assert ids == ["p1", "p10", "p2", "p3", "p4", "p5", "p6", "p7"]
    assert dropped.first()["dropped"] == 2  # the header and p8's five-field line


def test_bad_expression_line_raises(spark, scratch):
    bad = readers.parse_expression_lines(_lines(spark, scratch, "bad.txt", "patientid,geneid,v\np1,abc,1\n"))
    with pytest.raises(Exception):
        bad.collect()


def test_ratings_header_is_skipped_when_asked(spark, scratch):
    text = "userId,movieId,rating,timestamp\n" + RATINGS
    parsed = readers.parse_rating_lines(_lines(spark, scratch, "rh.csv", text), header=True)
    assert parsed.count() == 13
    assert parsed.filter(F.col("movie_id").isNull()).count() == 0


def test_movie_header_is_skipped_when_asked(spark, scratch):
    text = "movieId,title,genres\n" + MOVIES
    parsed = readers.parse_movie_lines(_lines(spark, scratch, "mh.csv", text), header=True)
    assert sorted(r.movie_id for r in parsed.collect()) == [1, 2, 3, 4, 5, 6, 7, 9]
